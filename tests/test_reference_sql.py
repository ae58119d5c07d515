import datetime as dt
import math
import os

import duckdb
import pytest

from mpilake.plans import jobs
from mpilake.plans.reference_sql import reference_sql

TABLES = ["pharmacy_patients", "clinic_patients", "imaging_patients", "clinic_visits", "clinic_diagnoses", "pharmacy_purchases",
          "clinic_observations", "consent_events"]

# Tables with odd rows (nulls, repeats, repeated keys) sit beside the scales when available.


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(n for n in reference_sql() if hasattr(jobs, n)))
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(reference_sql()[name]).fetchall()), key=repr)
    got_df = getattr(jobs, name)(spark, folder)
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=repr)
    assert len(got) == len(want)
    assert got == want


GIVEN_MASTERS = ["access_decisions", "consent_coverage", "search_patients", "consent_filter", "backfill_consent"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", GIVEN_MASTERS)
def test_governance_matches_reference_sql_given_masters(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    con = duckdb.connect()
    for t in TABLES + ["access_requests", "api_users"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    masters = jobs.golden_records(spark, folder).toPandas()
    con.register("golden_records", masters)
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(reference_sql()[f"{name}_given_masters"]).fetchall()), key=repr)
    got = sorted((tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, folder).collect()), key=repr)
    assert len(got) == len(want)
    assert got == want


GIVEN_DECISIONS = ["pairwise_metrics", "metrics_breakdown", "duplicate_rate_by_source", "duplicate_kpis", "match_method_share",
                   "gold_consent", "attach_master", "master_activity_summary", "patient_360"]
