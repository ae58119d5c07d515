from mpilake.operators import harmonize as H


def test_tables_of_the_same_name_keep_their_own_keys(spark):
    tables = {
        ("north", "patients"): spark.createDataFrame([], "name string, patient_code long"),
        ("south", "patients"): spark.createDataFrame([], "client_id string, ref_patient_id string"),
    }
    rows = H.detect_keys(H.catalog_of(spark, tables)).collect()
    found = {(r.source, r.table_name): (r.pk_column, r.patient_fk_column) for r in rows}
    assert found == {("north", "patients"): ("patient_code", None), ("south", "patients"): ("client_id", "ref_patient_id")}


def test_join_key_is_the_column_with_most_common_values(spark):
    left = spark.createDataFrame([(1, 10, "a", 5), (2, 20, "a", 5), (3, None, "b", 5), (3, 30, "c", 5)], "id int, patient_id int, ward_id string, other int")
    right = spark.createDataFrame([(1, 10, "a"), (9, 20, "a"), (8, 30, None), (7, 30, "z")], "id long, patient_id long, ward_id string")
    assert {r[0]: r[1] for r in H.common_values(left, right, ["id", "patient_id", "ward_id"]).collect()} == {"id": 1, "patient_id": 3, "ward_id": 1}
    assert H.discover_join_key(left, right) == ("patient_id", 3, "left_join")
    assert H.discover_join_key(left, right.drop("patient_id")) == ("id", 1, "union")
    assert H.discover_join_key(left, right.selectExpr("id + 100 AS id", "ward_id || 'x' AS ward_id")) == ("id", 0, "union")
    assert H.discover_join_key(left, right.select("id").withColumnRenamed("id", "number")) == (None, 0, "union")
    plan = H.common_values(left, right, ["id", "patient_id", "ward_id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # values, then one row per column


def test_a_field_whose_column_is_taken_gets_its_next_best(spark):
    # Both fields are most like the first column; the first field gets it, the second one the other column.
    tables = {("north", "illness"): spark.createDataFrame([], "id int, diagnosis_cod string, diag_cod string, inf string")}
    entities = spark.createDataFrame([("north", "illness", "Condition")], "source string, table_name string, entity string")
    found = {r["field"]: (r["column_name"], r["rule"]) for r in H.match_columns(H.catalog_of(spark, tables), entities).collect()}
    assert found == {"diagnosis": ("diagnosis_cod", "fuzzy"), "diagnosis_code": ("diag_cod", "fuzzy"), "info": ("inf", "fuzzy")}
