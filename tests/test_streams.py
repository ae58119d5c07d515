import os

from pyspark.sql import functions as F

from mpilake.plans import jobs


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_consent_stream_equals_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    cols = ["master_patient_id", "purpose", "granted", "recorded_at", "consent_id"]
    assert _rows(jobs.consent_state_stream(spark, folder), cols) == _rows(jobs.current_consent(spark, folder), cols)


def test_audit_stream_equals_decisions(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    stream = jobs.access_audit_stream(spark, folder)
    batch = jobs.access_decisions(spark, folder)
    assert stream.count() == batch.count() == stream.select("request_id").distinct().count()
    cols = ["request_id", "user_id", "username", "endpoint", "response_status"]
    assert _rows(stream, cols) == _rows(batch, cols)


def test_arrival_matching_equals_batch_resolution(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    cols = ["master_patient_id", "source_system", "source_patient_id", "method", "score"]
    assert _rows(jobs.patient_arrival_matching(spark, folder), cols) == _rows(jobs.resolve_identities(spark, folder), cols)


def test_hourly_stream_equals_batch_counts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    req = spark.read.parquet(os.path.join(folder, "access_requests.parquet")).dropDuplicates(["request_id"])
    batch = req.groupBy(F.date_trunc("hour", "requested_at").alias("window_start"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("api_key").isNull()).alias("unauthenticated"))
    cols = ["window_start", "endpoint", "requests", "unauthenticated"]
    assert _rows(jobs.hourly_access_counts_stream(spark, folder), cols) == _rows(batch, cols)


def test_restart_and_replay_add_nothing(spark, data_dir, tmp_path):
    from mpilake.operators import tables as TB
    from mpilake.plans.master_index import master_index
    from mpilake.streaming import jobs as ST

    folder = os.path.join(data_dir, "sf0.001")
    idx = master_index(spark, folder)
    path = os.path.join(folder, "access_requests.parquet")
    users = spark.read.parquet(os.path.join(folder, "api_users.parquet"))
    log, ckpt = str(tmp_path / "audit"), str(tmp_path / "ckpt")
    first = ST.access_audit_stream(ST.open_stream(spark, path, spark.read.parquet(path).schema), users, idx.current_consent,
                                   idx.golden, log, ckpt).count()
    again = ST.access_audit_stream(ST.open_stream(spark, path, spark.read.parquet(path).schema), users, idx.current_consent,
                                   idx.golden, log, ckpt).count()
    assert first == again == spark.read.parquet(path).select("request_id").distinct().count()
    batch = spark.createDataFrame([(1, "a")], "k int, v string")
    TB.append_batch(batch, str(tmp_path / "log"), 0)
    TB.append_batch(batch, str(tmp_path / "log"), 0)
    assert TB.read_batches(spark, str(tmp_path / "log")).count() == 1


def test_consent_state_with_snapshots(spark, data_dir, tmp_path):
    from mpilake.streaming import jobs as ST

    folder = os.path.join(data_dir, "sf0.001")
    path = os.path.join(folder, "consent_events.parquet")
    events = ST.open_stream(spark, path, spark.read.parquet(path).schema)
    got = ST.consent_state_stream(events, str(tmp_path / "log"), str(tmp_path / "ckpt"), snapshot_every=1)
    assert any(p.name.startswith("snapshot=") for p in (tmp_path / "log").iterdir())
    cols = ["master_patient_id", "purpose", "granted", "recorded_at", "consent_id"]
    assert _rows(got, cols) == _rows(jobs.current_consent(spark, folder), cols)
