import os


from mpilake.operators import tables as TB
from mpilake.plans import jobs
from mpilake.plans import pipelines as P

STORE_TABLES = ["raw_patient_records", "master_patients", "patient_identity_links", "business_records"]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_master_index_load_rerun_changes_nothing(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    store = str(tmp_path / "store")
    P.mpi_load(spark, folder, store)
    first = {t: _rows(TB.read_current(spark, f"{store}/{t}")) for t in STORE_TABLES}
    P.mpi_load(spark, folder, store)
    second = {t: _rows(TB.read_current(spark, f"{store}/{t}")) for t in STORE_TABLES}
    assert first == second


def test_resumed_lake_run_equals_direct_gold(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    root = str(tmp_path / "lake")
    assert P.lake_run(spark, folder, root, stop_after="silver_build") is None
    status = {r["step"]: r["status"] for r in P.zone_status(spark, root).collect()}
    assert status == {"raw_zone_extract": "done", "silver_build": "done", "gold_build": "pending"}
    resumed = P.lake_run(spark, folder, root)
    cols = ["encounter_id", "diagnosis_code", "patient_uuid", "master_patient_id", "admission_date", "mortality"]
    direct = jobs.gold_build(spark, folder).select(*cols)
    assert _rows(resumed.select(*cols)) == _rows(direct)


def test_second_extract_skips_unchanged(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    root = str(tmp_path / "lake")
    first = P.raw_zone_extract(spark, folder, root)
    assert {r["reason"] for r in first.collect()} == {"pipeline:full"}
    ledger_before = _rows(TB.read_current(spark, f"{root}/ledger"))
    second = P.raw_zone_extract(spark, folder, root, run_mode="incremental")
    rows = second.collect()
    assert {(r["extracted"], r["reason"], r["status"]) for r in rows} == {(False, "unchanged", "skipped")}
    assert {r["table_name"]: r["row_count"] for r in rows} == {r["table_name"]: r["row_count"] for r in first.collect()}
    assert _rows(TB.read_current(spark, f"{root}/ledger")) == ledger_before


def test_one_failing_table_does_not_stop_landing(spark, tmp_path):
    from pyspark.sql import functions as F

    from mpilake.sources import ingest as ING

    good = spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string")
    bad = spark.range(3).select(F.raise_error(F.lit("broken source")).alias("x"))
    landed = ING.land_tables(spark, {
        ("s", "good"): lambda: good, ("s", "bad"): lambda: bad, ("s", "absent"): lambda: spark.read.parquet(str(tmp_path / "absent")),
        ("s", "also_good"): lambda: good,
    }, str(tmp_path / "raw"))
    status = {r["table_name"]: (r["status"], r["row_count"]) for r in landed}
    assert status == {"good": ("ok", 2), "bad": ("error", None), "absent": ("error", None), "also_good": ("ok", 2)}
    report = {r["table_name"]: r for r in ING.extract_report(spark, landed).collect()}
    assert report["good"]["schema_text"] == "k:int, v:string"
    assert (report["good"]["column_count"], report["good"]["row_count"], report["good"]["status"]) == (2, 2, "ok")
    assert report["good"]["sample"] == '[{"k":1,"v":"a"},{"k":1,"v":"a"}]'
    assert (report["absent"]["column_count"], report["absent"]["status"]) == (None, "error")
    assert "PATH_NOT_FOUND" in report["absent"]["path"]


def test_landed_table_is_found_by_source_and_name(spark, tmp_path):
    from mpilake.sources import ingest as ING
    from mpilake.sources import scans as S

    for version, value in enumerate(["old", "new"]):
        df = spark.createDataFrame([(1, value)], "k int, v string")
        ING.land_tables(spark, {("landing_source", "things"): lambda: df}, str(tmp_path / f"raw{version}"))
        assert S.lake_scan(spark, "things", source="landing_source").collect() == df.collect()


def test_missing_register_file_fails(spark, tmp_path):
    import pytest

    from mpilake.sources import scans as S

    with pytest.raises(Exception):
        S.register_scan(spark, str(tmp_path / "absent.csv"), "pharmacy").count()


def test_register_scan_reads_text_and_file_name(spark, tmp_path):
    from mpilake.sources import scans as S

    path = tmp_path / "patients.csv"
    path.write_text("client_id,nom_complet\nPH1, Jean  \nPH1, Jean  \nPH2,\n")  # made-up register rows
    rows = S.register_scan(spark, str(path), "pharmacy").collect()
    assert [(r["client_id"], r["nom_complet"], r["source_system"], r["source_file"]) for r in rows] == [
        ("PH1", " Jean  ", "pharmacy", "patients.csv"), ("PH1", " Jean  ", "pharmacy", "patients.csv"), ("PH2", None, "pharmacy", "patients.csv")]


def test_fingerprint_hashes_whole_file(spark, tmp_path):
    import hashlib

    from mpilake.sources import ingest as ING

    a, b = tmp_path / "a.bin", tmp_path / "b.bin"
    payload = bytes(range(256)) * 40000  # about 10 MB, several read chunks
    a.write_bytes(payload)
    b.write_bytes(payload)
    rows = ING.file_fingerprint(spark, [str(a), str(b)]).collect()
    assert {r["sha256"] for r in rows} == {hashlib.sha256(payload).hexdigest()}
    assert {r["size"] for r in rows} == {len(payload)}


def test_silver_children_follow_metadata(spark, data_dir):
    from mpilake.operators import marts as M
    from mpilake.session import read_table

    folder = os.path.join(data_dir, "sf0.001")
    entities = P.conform_children(spark, lambda t: read_table(spark, folder, t))
    assert set(entities) == {"Encounter", "Condition", "Observation"}
    direct = M.conform_encounters(read_table(spark, folder, "clinic_visits"))
    assert _rows(entities["Encounter"]) == _rows(direct)
    assert entities["Observation"].columns[:5] == ["patient_uuid", "mortality", "parity", "gravida", "live_births"]


def _folder_tables(spark, data_dir, tmp_path, without=()):
    """The source tables, each a folder of several files."""
    from mpilake.session import read_table

    out = str(tmp_path / "tables")
    for tables in P.SOURCE_TABLES.values():
        for t in tables:
            if t not in without:
                read_table(spark, os.path.join(data_dir, "sf0.001"), t).limit(30).repartition(3).write.parquet(f"{out}/{t}.parquet")
    return out


def test_extract_of_folder_tables_notices_changes(spark, data_dir, tmp_path):
    folder = _folder_tables(spark, data_dir, tmp_path)
    root = str(tmp_path / "lake")
    first = P.raw_zone_extract(spark, folder, root).collect()
    assert {(r["status"], r["extracted"]) for r in first} == {("ok", True)}
    spark.read.parquet(f"{folder}/clinic_visits.parquet").limit(1).write.mode("append").parquet(f"{folder}/clinic_visits.parquet")
    second = {r["table_name"]: (r["reason"], r["status"]) for r in P.raw_zone_extract(spark, folder, root, run_mode="incremental").collect()}
    assert second.pop("clinic_visits") == ("changed", "ok")
    assert set(second.values()) == {("unchanged", "skipped")}
    report = TB.read_current(spark, f"{root}/reports").collect()
    assert all(r["column_count"] and r["schema_text"] and r["sample"] != "[]" for r in report)


def test_missing_table_stops_the_run_and_resume_extracts_only_it(spark, data_dir, tmp_path):
    import pytest

    from mpilake.session import read_table

    folder = _folder_tables(spark, data_dir, tmp_path, without=["imaging_exams"])
    root = str(tmp_path / "lake")
    with pytest.raises(RuntimeError, match="imaging.imaging_exams"):
        P.lake_run(spark, folder, root)
    assert {r["status"] for r in P.zone_status(spark, root).collect()} == {"pending"}
    ledger = TB.read_current(spark, f"{root}/ledger")
    assert ledger.count() == 7
    read_table(spark, os.path.join(data_dir, "sf0.001"), "imaging_exams").write.parquet(f"{folder}/imaging_exams.parquet")
    P.lake_run(spark, folder, root, stop_after="raw_zone_extract")
    reasons = {r["table_name"]: r["reason"] for r in TB.read_current(spark, f"{root}/reports").collect()}
    assert reasons.pop("imaging_exams") == "pipeline:full"
    assert set(reasons.values()) == {"landed"}


def test_full_run_clears_the_finished_steps_of_the_last_run(spark, tmp_path, monkeypatch):
    ran = []
    report = spark.createDataFrame([("s", "t", "ok")], "source string, table_name string, status string")
    monkeypatch.setattr(P, "raw_zone_extract", lambda *a, **k: ran.append("extract") or report)
    monkeypatch.setattr(P, "silver_build", lambda *a, **k: ran.append("silver"))
    monkeypatch.setattr(P, "raw_reader", lambda *a: None)
    monkeypatch.setattr(P.C, "LAYOUTS", {})
    monkeypatch.setattr(P.C, "canonicalize", lambda *a: None)
    monkeypatch.setattr(P, "read_table", lambda *a: None)
    root = str(tmp_path / "lake")
    gold = spark.createDataFrame([(1, "2024-01")], f"k int, {P.M.GOLD_PARTITION} string")
    monkeypatch.setattr(P, "gold_build", lambda *a, **k: ran.append("gold") or TB.publish(gold, f"{root}/gold/events"))
    P.lake_run(spark, "", root)
    first_sync = {r["step"]: r["last_sync"] for r in P.zone_status(spark, root).collect()}
    P.lake_run(spark, "", root, resume=False, stop_after="silver_build")
    zones = {r["step"]: r for r in P.zone_status(spark, root).collect()}
    assert [zones[s]["status"] for s in P.STEPS] == ["done", "done", "pending"]
    assert zones["silver_build"]["last_sync"] > first_sync["silver_build"]
    assert zones["gold_build"]["last_sync"] == first_sync["gold_build"]
    P.lake_run(spark, "", root)
    P.lake_run(spark, "", root)
    assert ran == ["extract", "silver", "gold", "extract", "silver", "gold"]


def test_tables_named_alike_in_two_sources_keep_their_own_links(spark):
    visits = "id int, {} string, admission_date string"
    tables = {
        ("north", "patients"): spark.createDataFrame([("N1",)], "patient_id string"),
        ("south", "patients"): spark.createDataFrame([(7, "S1", "2024-05-01")], visits.format("customer_id")),
        ("north", "visits"): spark.createDataFrame([(8, "N1", "2024-06-01")], visits.format("patient_id")),
    }
    out = P.conform_tables(spark, tables, {"north": "patients"}, {("south", "patients"): "Encounter", ("north", "visits"): "Encounter"},
                           patient_links={("south", "patients"): "customer_id"})
    assert set(out) == {"Encounter"}
    rows = {r["_source_system"]: r for r in out["Encounter"].collect()}
    assert {(s, str(r["admission_date"])) for s, r in rows.items()} == {("south", "2024-05-01"), ("north", "2024-06-01")}
    assert all(r["patient_uuid"] for r in rows.values())


def test_gold_refresh_writes_only_the_months_that_changed(spark, data_dir, tmp_path):
    from mpilake.session import read_table

    folder, lake = os.path.join(data_dir, "sf0.001"), str(tmp_path / "lake")
    consent = read_table(spark, folder, "consent_events")
    P.silver_build(spark, lambda t: read_table(spark, folder, t), lake)
    before = P.gold_build(spark, lake, consent).cache()
    assert before.count() and {r["version"] for r in P.gold_refresh(spark, lake).select("version").distinct().collect()} == {1}

    # One visit is corrected to another month, and one diagnosis gets another label.
    visit = before.where("admission_date IS NOT NULL").orderBy("encounter_id").first()
    patient = before.where("diagnosis IS NOT NULL").orderBy("patient_uuid").first()["patient_uuid"]
    encounters, conditions = (TB.read_current(spark, f"{lake}/silver/{e}") for e in ("encounter", "condition"))
    moved = f"IF(encounter_id = '{visit['encounter_id']}', DATE'2031-05-06', admission_date)"
    TB.publish(encounters.selectExpr(*(f"{moved} AS {c}" if c == "admission_date" else c for c in encounters.columns)), f"{lake}/silver/encounter")
    label = f"IF(patient_uuid = '{patient}', 'corrected', diagnosis)"
    TB.publish(conditions.selectExpr(*(f"{label} AS {c}" if c == "diagnosis" else c for c in conditions.columns)), f"{lake}/silver/condition")
    refreshed = P.gold_refresh(spark, lake)
    month = "date_format(admission_date, 'yyyy-MM')"
    hit = {visit["admission_date"].strftime("%Y-%m"), "2031-05", *(r[0] for r in before.where(f"patient_uuid = '{patient}'").selectExpr(month).collect())}
    assert {r[0] for r in refreshed.where("version = 2").selectExpr(month).distinct().collect()} <= hit
    assert {r[0] for r in refreshed.where("version = 1").selectExpr(month).distinct().collect()}.isdisjoint(hit)
    got = _rows(refreshed.select(*before.columns))
    assert got == _rows(P.gold_build(spark, lake, consent)) != _rows(before)
    assert any(r["diagnosis"] == "corrected" for r in refreshed.collect())


def test_gold_needs_people_but_no_other_table(spark, tmp_path):
    import pytest

    lake = str(tmp_path / "lake")
    consent = spark.createDataFrame([], "consent_id long, master_patient_id string, purpose string, granted boolean, recorded_at timestamp")
    with pytest.raises(ValueError, match="Patient entity is missing"):
        P.gold_build(spark, lake, consent)
    decisions = spark.createDataFrame([("PAT-0001", "consultation", "7", "new_master", 1.0)],
                                      "master_patient_id string, source_system string, source_patient_id string, method string, score double")
    clinic = spark.createDataFrame([(7, "Ana", "Rabe", "1990-01-02", "F")], "patient_code long, prenom string, nom string, date_naiss string, genre string")
    TB.publish(decisions, f"{lake}/silver/decisions")
    TB.publish(P.people_of({"consultation": clinic}, decisions), f"{lake}/silver/person")
    assert P.gold_build(spark, lake, consent).count() == 0
    assert [tuple(r) for r in TB.read_current(spark, f"{lake}/gold/consent").select("master_patient_id", "name").collect()] == [("PAT-0001", "Ana Rabe")]
