"""Whole jobs over a few made-up people whose results are known by hand."""

import datetime as dt
import hashlib

import pytest

from mpilake.operators import canonical as C
from mpilake.operators import identity as I
from mpilake.operators import marts as M
from mpilake.plans import jobs
from mpilake.sources import ingest as ING
from mpilake.sources import scans as S

T0 = dt.datetime(2024, 1, 1, 10)
TABLES = {
    "pharmacy_patients": ("client_id string, nom_complet string, naissance string, cin string, ville_naissance string, adresse string, sexe string, telephone string", [
        ("PH1", "Voahangy Solofo", "1958-02-28", "301 958 022 811", "Antsirabe", "Lot 4", "F", None),
        ("PH2", "Tiana  Fanja", "2003-11-09", None, "Mahajanga", None, "F", None)]),
    "clinic_patients": ("patient_code long, prenom string, nom string, date_naiss string, no_cin string, ville_nai string, genre string, phone_number string", [
        (7, "V.", "Solofo", "28/02/1958", "301958022811", "", "female", None), (8, "Hery", "Rabe", "01/01/1990", None, "Toliara", "male", None)]),
    "imaging_patients": ("id_personne string, patient_name string, dob string, cin_number string, birth_place string, sex string, tel string", [
        ("IM1", "Tiana Fanjaa", "2003/11/09", None, "MAHAJANGA", "femme", None)]),
    "pharmacy_purchases": ("purchase_id string, customer_id string, medicine string, quantity string, purchase_date string", [
        ("b1", "PH1", "A", "1", "2024-01-02"), ("b1", "PH1", "A", "1", "2024-01-02"), ("b2", "PH9", "A", None, None), ("b3", None, "B", "2", None)]),
    "clinic_visits": ("id long, patient_id long, admission_date string, discharge_date string, create_date string, visit_type string", [
        (1, 7, "2024-03-02", "2024-03-04", "2024-03-02", "urgence"), (2, 8, "2024-03-05", None, "2024-03-05", None), (3, None, "2019-01-01", None, "2019-01-01", None)]),
    "clinic_diagnoses": ("id long, patient_id long, diagnosis string, diagnosis_code string, category string, code string, info string, name string", [
        (50, 7, "Malaria", "B54", "Infection", "B54", "x", "x"), (51, 8, "Diarrhee", "A09", None, "A09", "x", "x")]),
    "clinic_observations": ("id long, patient_id long, mortality int, parity int, gravida int, live_births int", [(90, 7, 0, 1, 1, 1), (91, 8, 1, None, None, None)]),
    "imaging_exams": ("exam_id string, patient_code string, exam_type string, exam_date string", [("e1", "IM1", "radio", "2024-02-01")]),
    "linkage_truth": ("source string, source_patient_id string, ground_truth_id long", [
        ("pharmacy", "PH1", 1), ("consultation", "7", 1), ("pharmacy", "PH2", 2), ("imaging", "IM1", 2), ("consultation", "8", 3)]),
    "consent_events": ("consent_id long, master_patient_id string, purpose string, granted boolean, recorded_at timestamp_ntz", [
        (1, "PAT-0001", "research", True, T0), (2, "PAT-0003", "research", False, T0), (3, "PAT-0009", "marketing", True, T0), (4, "PAT-0002", "marketing", True, T0)]),
    "api_users": ("user_id long, username string, api_key_hash string, role string, active boolean", [(1, "ana", "0" * 64, "admin", True)]),
    "access_requests": ("request_id long, api_key string, endpoint string, method string, master_patient_id string, purpose string, search string, page int, ip_address string, requested_at timestamp_ntz", [
        (i, "no such key", "/audit", "GET", None, None, None, None, "192.0.2.1", T0 + dt.timedelta(minutes=i % 3)) for i in range(205)]),
}


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("world"))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_masters_and_their_explanations(spark, world):
    links = {r["source_patient_id"]: r for r in jobs.identity_map(spark, world).collect()}
    assert {k: (r["master_patient_id"], r["match_method"], r["match_score"]) for k, r in links.items()} == {
        "PH1": ("PAT-0001", "new_master", 1.0), "7": ("PAT-0001", "exact", 1.0), "PH2": ("PAT-0002", "new_master", 1.0),
        "IM1": ("PAT-0002", "probabilistic", 0.878), "8": ("PAT-0003", "new_master", 1.0)}
    assert [links[k]["explanation"] for k in ("7", "IM1", "8")] == [
        "nom, date de naissance et CIN normalises identiques", "similarite nom/date/CIN/ville au-dessus du seuil",
        "aucun match explicable au-dessus du seuil"]
    golden = jobs.golden_records(spark, world).select("master_patient_id", "full_name", "cin", "birth_city", "address", "gender")
    assert rows(golden) == [("PAT-0001", "Voahangy Solofo", "301958022811", "Antsirabe", "Lot 4", "F"),
                            ("PAT-0002", "Tiana Fanja", "", "Mahajanga", "", "F"), ("PAT-0003", "Hery Rabe", "", "Toliara", "", "M")]


def test_counts_of_the_platform_and_of_silver(spark, world):
    assert {r["table_name"]: r["row_count"] for r in jobs.platform_counts(spark, world).collect()} == {
        "raw_patient_records": 5, "master_patients": 3, "patient_identity_links": 5, "purchase_records": 1, "consultation_records": 2, "imaging_records": 1}
    assert {r["_source_table"]: r["row_count"] for r in jobs.silver_table_counts(spark, world).collect()} == {
        "pharmacy_patients": 2, "clinic_patients": 2, "imaging_patients": 1, "clinic_visits": 3, "clinic_diagnoses": 2, "clinic_observations": 2}


def test_linked_records_keep_the_source_row_and_reject_orphans(spark, world):
    frames = {d: spark.read.parquet(f"{world}/{t}.parquet") for d, t in
              [("purchase", "pharmacy_purchases"), ("consultation", "clinic_visits"), ("exam", "imaging_exams")]}
    good, bad = M.link_records(frames, jobs.resolve_identities(spark, world))
    linked = {r["source_record_id"]: r for r in good.collect()}
    assert {k: r["master_patient_id"] for k, r in linked.items()} == {"b1": "PAT-0001", "1": "PAT-0001", "2": "PAT-0003", "e1": "PAT-0002"}
    assert linked["b1"]["payload"] == '{"purchase_id":"b1","customer_id":"PH1","medicine":"A","quantity":"1","purchase_date":"2024-01-02"}'
    assert rows(bad.select("source_record_id", "reason")) == [("3", "missing patient id"), ("b2", "unknown patient"), ("b3", "missing patient id")]


def test_reports_and_quality(spark, world):
    consented = jobs.consented_admissions_summary(spark, world).first()
    assert (consented["admissions"], consented["hidden_rows"]) == (1, 1)
    report = {(r["section"], r["item"], r["measure"]): r["value"] for r in jobs.monthly_activity_report(spark, world).collect()}
    assert report["headline", "period", "admissions"] == 2 and report["top_diagnoses", "B54 Malaria", "n"] == 1
    quality = {r["slice_value"]: (r["tp"], r["fp"], r["fn"], r["f1"]) for r in jobs.linkage_evaluation_run(spark, world).collect()}
    assert quality["all"] == (2, 0, 0, 1.0) and quality["imaging"][:3] == (1, 0, 0)
    joined = jobs.clinic_visit_observations(spark, world)
    assert joined.count() == 3 and joined.where("mortality = 1").count() == 1


def test_consent_batch_and_audit_log(spark, world):
    assert {r["consent_id"]: r["status"] for r in jobs.record_consent(spark, world).collect()} == {
        1: "accepted", 2: "accepted", 3: "unknown_master", 4: "invalid_purpose"}
    log = jobs.audit_trail(spark, world).collect()
    newest = sorted(range(205), key=lambda i: (-(i % 3), -i))[:200]
    assert [r["request_id"] for r in sorted(log, key=lambda r: r["rank"])] == newest
    assert {(r["username"], r["response_status"]) for r in log} == {("anonymous", 401)}


def test_integrity_checks_name_what_is_wrong(spark):
    ids = spark.createDataFrame([("PAT-0001", "new_master"), ("PAT-0002", "exact")], "master_patient_id string, method string")
    masters = ids.where("method = 'new_master'")
    checks = M.integrity_checks(ids, ids, masters, ids, ids.limit(0))
    assert {r["check_name"]: (r["expected"], r["actual"], r["passed"]) for r in checks.collect()} == {
        "links": (2, 2, True), "masters": (1, 1, True), "orphan_links": (0, 1, False), "orphan_business": (0, 0, True)}
    with pytest.raises(RuntimeError, match="orphan_links"):
        M.assert_integrity(checks)
    M.assert_integrity(checks.where("passed"))


def test_catalog_envelopes_and_freshness(spark):
    catalog = spark.createDataFrame([("visits", "id"), ("visits", "ward"), ("wards", "id"), ("beds", "id")], "table_name string, column_name string")
    keys = spark.createDataFrame([("visits", "wards"), ("wards", "beds"), ("visits", "visits")], "table_name string, referenced_table string")
    assert rows(S.source_catalog(catalog, keys, "visits", ["rates"])) == [("rates", "configured", 0), ("visits", "main", 2), ("wards", "referenced", 1)]
    register = spark.createDataFrame([(" a ", 1, None), ("a", 1, None), (" ", 2, "x"), (None, 3, "x"), ("b", 4, "x")], "id string, n int, v string")
    kept = ING.raw_envelope(register, "s", "id", "file", T0)
    assert rows(kept.select("source_patient_id", "payload")) == [("a", '{"id":" a ","n":"1"}'), ("b", '{"id":"b","n":"4","v":"x"}')]
    ledger = [("s", "one", "b1", "x", 1, 10, T0, ""), ("s", "two", "b2", "x", 1, 20, T0 + dt.timedelta(1), ""), ("s", "two", "b0", "x", 1, 5, T0, "")]
    fresh = ING.source_freshness(spark.createDataFrame(ledger, ING.LEDGER_SCHEMA)).first()
    assert tuple(fresh) == ("s", 2, T0 + dt.timedelta(1), "two", 20)


def test_contradictions_within_a_master(spark):
    D = dt.date
    decisions = spark.createDataFrame([("P1", "imaging", "b"), ("P1", "pharmacy", "z"), ("P1", "pharmacy", "a"), ("P2", "pharmacy", "c"), ("P2", "imaging", "d")],
                                      "master_patient_id string, source_system string, source_patient_id string")
    records = spark.createDataFrame([
        ("imaging", "b", "12", "M", D(1990, 1, 1)), ("pharmacy", "z", "", "", D(1990, 1, 2)), ("pharmacy", "a", "11", "M", None),
        ("pharmacy", "c", "15", "F", None), ("imaging", "d", "", "F", D(1980, 1, 1))],
        "source_system string, source_patient_id string, cin string, gender string, birth_date date")
    assert rows(I.merge_conflicts(decisions, records)) == [
        ("P1", 3, ["cin", "birth_date"], ["11", "12"], ["M"], [D(1990, 1, 1), D(1990, 1, 2)], ["pharmacy:a", "pharmacy:z", "imaging:b"])]


def test_quality_of_identity_fields(spark, world):
    found = {(r["source_system"], r["field"]): tuple(r)[2:] for r in jobs.data_quality_report(spark, world).collect()}
    assert len(found) == 18
    assert found["pharmacy", "cin"] == (2, 1, 0, 1, 50.0, 1, "301958022811", 1)
    assert found["consultation", "birth_city"] == (2, 1, 0, 1, 50.0, 1, "Toliara", 1)
    assert found["imaging", "phone"] == (1, 1, 0, 0, 0.0, 0, None, 0)
    bad = spark.createDataFrame([("1", " ", "00/00/0000", "N/A", "x", "?", "x"), ("2", "A. B", "1900-01-01", "", "x", "F", "x"), ("3", "A B", "01/01/1900", None, "y", "M", None)],
                                "id_personne string, patient_name string, dob string, cin_number string, birth_place string, sex string, tel string")
    found = {r["field"]: tuple(r)[2:] for r in C.quality_report({"imaging": bad}).collect()}
    assert found["birth_date"] == (3, 0, 1, 2, 200 / 3, 1, "1900-01-01", 2) and found["cin"][:4] == (3, 2, 1, 0)
    assert found["full_name"] == (3, 1, 0, 2, 200 / 3, 1, "A B", 2) and found["birth_city"][-2:] == ("x", 2)


def test_encounters_of_all_sources(spark, world):
    made = {(r["source_system"], r["encounter_id"]): r for r in jobs.linked_encounters_build(spark, world).collect()}
    assert {k: r["patient_known"] for k, r in made.items()} == {
        ("pharmacy", "b1"): True, ("pharmacy", "b2"): False, ("pharmacy", "b3"): False, ("consultation", "1"): True,
        ("consultation", "2"): True, ("consultation", "3"): False, ("imaging", "e1"): True}
    assert made["consultation", "1"]["visit_type"] == "urgence" and made["imaging", "e1"]["visit_type"] is None
    assert made["pharmacy", "b1"]["admission_date"] == dt.date(2024, 1, 2) and made["pharmacy", "b3"]["patient_uuid"] is None
    assert made["imaging", "e1"]["patient_uuid"] == hashlib.sha256(b"imaging|imaging_IM1").hexdigest()
