"""Activity reports over the GOLD events table and master-index KPIs.

All reports start from ``report_filter`` (an admission period, optionally one sex) expressed as Column
predicates, so Catalyst pushes them into the scan of a stored GOLD table. Top-k results are ordered totally
(count, then code, then label) so ties never make the output depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Age-at-admission buckets of the diagnosis heatmap, in days (inclusive upper bounds, last open).
HEATMAP_BUCKETS = [
    ("d0_28", None, 28),
    ("d29_59", 29, 59),
    ("d60_335", 60, 335),
    ("d336_1460", 336, 1460),
    ("d1461_5110", 1461, 5110),
    ("d5111_8765", 5111, 8765),
    ("d8766_21548", 8766, 21548),
    ("d21549_up", 21549, None),
]


def report_filter(events: DataFrame, start: str, end: str, sex: str | None = None) -> DataFrame:
    """Rows admitted in [start, end]; ``sex`` applies only when it is exactly 'male' or 'female'.

    On a GOLD table laid out by ``admission_month`` the implied month range is added, so whole month
    folders outside the period are never read.
    """
    cond = F.col("admission_date").isNotNull() & F.col("admission_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    if "admission_month" in events.columns:
        cond = cond & F.col("admission_month").between(F.lit(str(start)[:7]), F.lit(str(end)[:7]))
    if sex in ("male", "female"):
        cond = cond & (F.col("gender") == sex)
    return events.where(cond)


def _pct(num, den):
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(F.round(100.0 * num / den, 2))


def admissions_summary(rows: DataFrame) -> DataFrame:
    """Admissions (rows), infant mortality % and maternal mortality %, both over all rows."""
    infant = (F.col("mortality") == 1) & F.col("birth_date").isNotNull() & (F.datediff("admission_date", "birth_date") <= 365)
    maternal = (F.col("mortality") == 1) & (F.col("gender") == "female") & F.col("diagnosis_code").startswith("O")
    agg = rows.agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_if(F.coalesce(infant, F.lit(False))).alias("_infant"),
        F.count_if(F.coalesce(maternal, F.lit(False))).alias("_maternal"),
    )
    return agg.select(
        F.col("admissions").cast("long"),
        _pct(F.col("_infant"), F.col("admissions")).alias("infant_mortality_pct"),
        _pct(F.col("_maternal"), F.col("admissions")).alias("maternal_mortality_pct"),
    )


def _ranked(df: DataFrame, order, limit: int | None = None, offset: int = 0) -> DataFrame:
    rows = df.orderBy(*order)
    if offset:
        rows = rows.offset(offset)
    if limit is not None:
        rows = rows.limit(limit)
    # The window only sees the (bounded) page.
    return rows.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("int"))


def top_diagnoses(rows: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent (code, label) pairs, ties by code then label."""
    counts = rows.where(F.col("diagnosis_code").isNotNull()).groupBy("diagnosis_code", "diagnosis").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("diagnosis_code").asc(), F.col("diagnosis").asc_nulls_first()]
    return _ranked(counts, order, k).select("rank", "diagnosis_code", "diagnosis", "n")


def _bucket_counts(rows: DataFrame) -> DataFrame:
    d = F.datediff("admission_date", "birth_date")
    aggs = []
    for name, lo, hi in HEATMAP_BUCKETS:
        cond = F.col("birth_date").isNotNull()
        if lo is not None:
            cond = cond & (d >= lo)
        if hi is not None:
            cond = cond & (d <= hi)
        aggs.append(F.count_if(cond).cast("long").alias(name))
    aggs.append(F.count(F.lit(1)).cast("long").alias("total"))
    return rows.where(F.col("diagnosis_code").isNotNull()).groupBy("diagnosis_code", "diagnosis").agg(*aggs)


def _heat_order():
    return [F.col("total").desc(), F.col("diagnosis_code").asc(), F.col("diagnosis").asc_nulls_first()]

_HEAT_COLS = ["rank", "diagnosis_code", "diagnosis", *[b[0] for b in HEATMAP_BUCKETS], "total"]


def diagnosis_age_heatmap(rows: DataFrame, k: int = 15) -> DataFrame:
    """Per diagnosis, cases in eight age-at-admission buckets and in total; the k largest totals."""
    return _ranked(_bucket_counts(rows), _heat_order(), k).select(*_HEAT_COLS)


def heatmap_long(wide: DataFrame) -> DataFrame:
    """One row per (diagnosis, bucket) with its count."""
    names = [b[0] for b in HEATMAP_BUCKETS]
    return wide.unpivot(["rank", "diagnosis_code", "diagnosis", "total"], names, "bucket", "cases")


def diagnosis_list(rows: DataFrame, page: int = 1, page_size: int = 20) -> DataFrame:
    """All diagnoses ranked as in the heatmap, one page, with the number of diagnoses."""
    counts = _bucket_counts(rows)
    n = counts.count()
    page = max(int(page), 1)
    return _ranked(counts, _heat_order(), page_size, (page - 1) * page_size).select(
        *_HEAT_COLS, F.lit(n).cast("long").alias("n_diagnoses")
    )


def morbidity_mortality(rows: DataFrame) -> DataFrame:
    """Cases, deaths and case fatality per (category, code, label); a NULL category reads 'Autre'."""
    g = rows.where(F.col("diagnosis_code").isNotNull()).groupBy("category", "diagnosis_code", "diagnosis").agg(
        F.count(F.lit(1)).cast("long").alias("cases"), F.count_if(F.col("mortality") == 1).cast("long").alias("deaths")
    )
    return g.select(
        F.coalesce("category", F.lit("Autre")).alias("category"), "diagnosis_code", "diagnosis", "cases", "deaths",
        (100.0 * F.col("deaths") / F.col("cases")).alias("fatality_pct"),
    )


def maternity_monthly(rows: DataFrame) -> DataFrame:
    """Women per admission month: admissions, deliveries, maternal deaths, live births; a NULL month row
    carries the period totals, present even for an empty period (a global aggregate, not a client-side sum)."""
    women = rows.where(F.col("gender") == "female").withColumn("month", F.date_format("admission_date", "yyyy-MM"))
    delivery = F.coalesce(F.col("diagnosis_code").startswith("O"), F.lit(False))
    measures = [
        F.count(F.lit(1)).cast("long").alias("admissions"),
        F.count_if(delivery).cast("long").alias("deliveries"),
        F.count_if(delivery & (F.col("mortality") == 1)).cast("long").alias("maternal_deaths"),
        F.coalesce(F.sum(F.coalesce("live_births", F.lit(0))), F.lit(0)).cast("long").alias("live_births"),
    ]
    monthly = women.groupBy("month").agg(*measures)
    total = women.agg(*measures).select(F.lit(None).cast("string").alias("month"), "*")
    return monthly.unionByName(total).select("month", "admissions", "deliveries", "maternal_deaths", "live_births")


def duplicate_kpis(attached: DataFrame) -> DataFrame:
    """Records, distinct masters, duplicates and the duplicate rate in percent."""
    agg = attached.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("master_patient_id").alias("masters"),
        F.count_if(F.col("is_duplicate")).alias("duplicates"),
    )
    rate = F.when(F.col("records") == 0, F.lit(0.0)).otherwise(F.round(100.0 * F.col("duplicates") / F.col("records"), 2))
    return agg.select(F.col("records").cast("long"), F.col("masters").cast("long"), F.col("duplicates").cast("long"), rate.alias("duplicate_rate"))


def match_method_share(attached: DataFrame) -> DataFrame:
    """Rows per non-null match method and its share of all rows with a method."""
    counts = attached.where(F.col("match_method").isNotNull()).groupBy("match_method").agg(F.count(F.lit(1)).alias("n"))
    # The window spans the handful of method rows only.
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return counts.select("match_method", F.col("n").cast("long"), F.round(100.0 * F.col("n") / total, 2).alias("pct"))


def duplicate_rate_by_source(decisions: DataFrame) -> DataFrame:
    """Per source: records, duplicates, masters created and the duplicate rate."""
    g = decisions.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("method") != "new_master").alias("duplicates"),
        F.count_if(F.col("method") == "new_master").alias("masters_created"),
    )
    return g.select(
        "source_system", F.col("records").cast("long"), F.col("duplicates").cast("long"), F.col("masters_created").cast("long"),
        F.round(100.0 * F.col("duplicates") / F.col("records"), 2).alias("duplicate_rate"),
    )


def master_activity_summary(identity: DataFrame, business: DataFrame, activity_date) -> DataFrame:
    """Per master: linked records, sources, business records per domain and first / last activity date.

    ``activity_date`` is a Column giving each business record's parsed date. Business records are reduced
    per master (map-side partial aggregation absorbs very active masters) before the join.
    """
    links = identity.groupBy("master_patient_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_records"), F.count_distinct("source_system").cast("long").alias("n_sources")
    )
    acts = business.withColumn("_d", activity_date).groupBy("master_patient_id").agg(
        F.count_if(F.col("domain") == "purchase").cast("long").alias("n_purchases"),
        F.count_if(F.col("domain") == "consultation").cast("long").alias("n_consultations"),
        F.count_if(F.col("domain") == "exam").cast("long").alias("n_exams"),
        F.min("_d").alias("first_activity"),
        F.max("_d").alias("last_activity"),
    )
    out = links.join(acts, "master_patient_id", "left")
    return out.select(
        "master_patient_id", "n_records", "n_sources",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["n_purchases", "n_consultations", "n_exams"]],
        "first_activity", "last_activity",
    )


def lab_positivity(results: DataFrame) -> DataFrame:
    """Per exam: tests performed, new cases, positives and positivity percentage.

    ``results`` holds one row per test with exam, patient_key, test_date and a boolean positive; a new case is
    a patient's first positive test of that exam.
    """
    first_pos = results.where(F.col("positive")).groupBy("exam", "patient_key").agg(F.min("test_date").alias("_first"))
    new_cases = first_pos.groupBy("exam").agg(F.count(F.lit(1)).alias("new_cases"))
    g = results.groupBy("exam").agg(
        F.count(F.lit(1)).cast("long").alias("tests"), F.count_if(F.col("positive")).cast("long").alias("positives")
    )
    out = g.join(new_cases, "exam", "left")
    return out.select(
        "exam", "tests", F.coalesce("new_cases", F.lit(0)).cast("long").alias("new_cases"), "positives",
        F.when(F.col("tests") == 0, F.lit(0.0)).otherwise(F.round(100.0 * F.col("positives") / F.col("tests"), 2)).alias("positivity_pct"),
    )


def malaria_kpis(tests: DataFrame) -> DataFrame:
    """Monthly malaria indicators with a NULL-month total row, which also counts tests without a month.

    ``tests`` has month, method ('rdt' rapid test or 'slide'), positive and treated booleans.
    positivity = positive rapid tests / rapid tests; treatment rate = treated positive tests / positive tests.
    """
    rdt = F.col("method") == "rdt"
    g = tests.rollup("month").agg(
        F.count_if(rdt).cast("long").alias("rdt_performed"),
        F.count_if(rdt & F.col("positive")).cast("long").alias("rdt_positive"),
        F.count_if(F.col("positive")).cast("long").alias("cases"),
        F.count_if(F.col("positive") & F.col("treated")).cast("long").alias("treated"),
        F.grouping("month").alias("_total"),
    ).where("_total = 1 OR month IS NOT NULL")
    return g.select(
        "month", "rdt_performed", "rdt_positive", "cases", "treated",
        F.when(F.col("rdt_performed") == 0, F.lit(0.0)).otherwise(F.round(100.0 * F.col("rdt_positive") / F.col("rdt_performed"), 2)).alias("rdt_positivity_pct"),
        F.when(F.col("cases") == 0, F.lit(0.0)).otherwise(F.round(100.0 * F.col("treated") / F.col("cases"), 2)).alias("treatment_rate_pct"),
    )
