import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from mpilake.operators import governance as G

T0 = dt.datetime(2024, 1, 1, 10, 0)
EV = "consent_id bigint, master_patient_id string, purpose string, granted boolean, recorded_at timestamp_ntz"


def test_current_consent_latest_wins(spark):
    ev = spark.createDataFrame([
        (1, "PAT-0001", "research", True, T0),
        (2, "PAT-0001", "research", False, T0 + dt.timedelta(hours=1)),   # revoked later
        (3, "PAT-0002", "research", False, T0),
        (4, "PAT-0002", "research", True, T0),                            # same instant: larger id wins
        (5, "PAT-0003", "research", None, T0),                            # NULL reads as refusal
        (6, "PAT-0004", " research", True, T0),                           # not a valid purpose
        (7, "PAT-0005", "analytics", True, T0 + dt.timedelta(days=5)),
        (8, "PAT-0005", "analytics", False, T0),                          # late arrival, older time
        (8, "PAT-0005", "analytics", False, T0),                          # delivered twice
    ], EV)
    cur = {(r["master_patient_id"], r["purpose"]): (r["granted"], r["consent_id"]) for r in G.current_consent(ev).collect()}
    assert cur == {("PAT-0001", "research"): (False, 2), ("PAT-0002", "research"): (True, 4),
                   ("PAT-0003", "research"): (False, 5), ("PAT-0005", "analytics"): (True, 7)}


def test_consent_filter_hides_and_rejects_unknown_purpose(spark):
    masters = spark.createDataFrame([("PAT-0001",), ("PAT-0002",), ("PAT-0003",)], "master_patient_id string")
    ev = spark.createDataFrame([(1, "PAT-0001", "research", True, T0), (2, "PAT-0002", "research", False, T0)], EV)
    visible, hidden = G.consent_filter(masters, G.current_consent(ev), "research")
    assert [r[0] for r in visible.collect()] == ["PAT-0001"] and hidden.count() == 2
    with pytest.raises(ValueError):
        G.consent_filter(masters, G.current_consent(ev), "marketing")


def test_access_decisions_rules(spark):
    # Keys and users are made up for the test.
    def h(k):
        return hashlib.sha256(k.encode()).hexdigest()
    users = spark.createDataFrame([(1, "admin", h("ka"), "admin", True), (2, "ana", h("kb"), "analyst", True),
                                   (3, "view", h("kc"), "viewer", True), (4, "old", h("kd"), "admin", False)],
                                  "user_id bigint, username string, api_key_hash string, role string, active boolean")
    masters = spark.createDataFrame([("PAT-0001",), ("PAT-0002",)], "master_patient_id string")
    ev = spark.createDataFrame([(1, "PAT-0001", "research", True, T0), (2, "PAT-0009", "research", True, T0)], EV)
    req = spark.createDataFrame([
        (1, None, "/patients", "GET", None, "research"),
        (2, "kd", "/patients", "GET", None, "research"),
        (3, "kc", "/patients", "GET", None, "research"),
        (4, "kb", "/audit", "GET", None, None),
        (5, "kb", "/patients", "GET", None, "marketing"),
        (6, "kb", "/patients/{id}", "GET", "PAT-0002", "research"),
        (7, "kb", "/patients/{id}", "GET", "PAT-0009", "research"),
        (8, "kb", "/patients/{id}", "GET", "PAT-0001", "research"),
        (9, "ka", "/consents", "POST", None, None),
        (9, "ka", "/consents", "POST", None, None),
        (10, " kb", "/metrics", "GET", None, None),
    ], "request_id bigint, api_key string, endpoint string, method string, master_patient_id string, purpose string")
    req = req.withColumn("ip_address", req.api_key).withColumn("requested_at", F.lit(T0))
    out = {r["request_id"]: (r["response_status"], r["refusal_reason"], r["user_id"])
           for r in G.access_decisions(req, users, G.current_consent(ev), masters).collect()}
    assert out[1] == (401, None, None) and out[2][0] == 401 and out[10][0] == 401
    assert out[3][0] == 403 and out[4][0] == 403 and out[5][0] == 422
    assert out[6] == (403, "consentement non accorde pour la finalite research", 2)
    assert out[7][0] == 404 and out[8][0] == 200 and out[9][0] == 200 and len(out) == 10


def test_search_pages_and_counts(spark):
    masters = spark.createDataFrame([(f"PAT-000{i}", n, c) for i, (n, c) in enumerate(
        [("Rakoto Jean", "111"), ("rabe hery", ""), ("Zo", "222"), ("Rasoa", ""), ("Ravo", ""), ("Koto", "")], start=1)],
        "master_patient_id string, full_name string, cin string").withColumn("birth_date", F.lit(None).cast("date")).withColumn("gender", F.lit(""))
    ev = spark.createDataFrame([(i, f"PAT-000{i}", "api_access", i != 5, T0) for i in range(1, 7)], EV)
    page = G.search_patients(masters, G.current_consent(ev), " RA ", "api_access", page=2, page_size=2).collect()
    # matches: Rakoto, rabe, Rasoa, Ravo (hidden: not granted) -> visible 3 ordered rabe, rakoto, rasoa
    assert [(r["position"], r["master_patient_id"], r["total"], r["hidden"]) for r in page] == [(3, "PAT-0004", 3, 1)]


def test_backfill_never_touches_history(spark):
    masters = spark.createDataFrame([("PAT-0001",), ("PAT-0002",)], "master_patient_id string")
    ev = spark.createDataFrame([(1, "PAT-0001", "api_access", False, T0)], EV)
    out = G.backfill_consent(masters, ev).collect()
    assert ("PAT-0001", "api_access") not in {(r[0], r[1]) for r in out}
    for r in out:
        bucket = int(hashlib.sha1(r["master_patient_id"].encode()).hexdigest()[:8], 16) % 10
        assert r["bucket"] == bucket
        assert {"api_access": True, "research": bucket < 7, "analytics": bucket < 4}[r["purpose"]]
