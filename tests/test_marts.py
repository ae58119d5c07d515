from mpilake.operators import marts as M


def test_rows_are_moved_before_they_become_json(spark):
    frames = {
        "purchase": spark.createDataFrame([("A1", "P1", None), ("A2", "P9", "2")], "purchase_id string, customer_id string, quantity string"),
        "consultation": spark.createDataFrame([(1, 7)], "id bigint, patient_id bigint"),
        "exam": spark.createDataFrame([("E1", None)], "exam_id string, patient_code string"),
    }
    decisions = spark.createDataFrame(
        [("pharmacy", "P1", "PAT-0001"), ("consultation", "7", "PAT-0002")], "source_system string, source_patient_id string, master_patient_id string"
    )
    business, rejects = M.link_records(frames, decisions)
    assert {(r["master_patient_id"], r["payload"]) for r in business.collect()} == {
        ("PAT-0001", '{"purchase_id":"A1","customer_id":"P1"}'), ("PAT-0002", '{"id":"1","patient_id":"7"}')
    }
    assert {(r["reason"], r["payload"]) for r in rejects.collect()} == {
        ("unknown patient", '{"purchase_id":"A2","customer_id":"P9","quantity":"2"}'), ("missing patient id", '{"exam_id":"E1"}')
    }
    lines = business._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    joins = [i for i, line in enumerate(lines) if line.lstrip(" :+-").startswith("Join")]
    assert len(joins) == 3
    for i in joins:
        end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
        assert not any("to_json" in line for line in lines[i + 1 : end])
