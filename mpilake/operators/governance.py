"""Consent and access governance as table operators.

The consent history is append-only; the current state of a (master, purpose) pair is its latest event.
Every check treats a missing state as a refusal. Access requests are decided in bulk with joins against the
user table, the current consent state and the master list, and every decision is written to the audit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The closed list of purposes a consent can be given for (case and spaces matter).
VALID_PURPOSES = ["api_access", "research", "analytics"]

# Largest user table broadcast to the request log; a bigger one is joined by a shuffle instead.
BROADCAST_USER_LIMIT = 100_000

# Reason recorded when a patient read is refused for lack of consent (followed by the purpose).
CONSENT_REFUSAL_PREFIX = "consentement non accorde pour la finalite "

# Demo consent rule: every master grants api_access; research below bucket 7; analytics below bucket 4.
DEMO_PURPOSE_CUTOFFS = [("api_access", 10), ("research", 7), ("analytics", 4)]


def check_purpose(purpose: str) -> str:
    if purpose not in VALID_PURPOSES:
        raise ValueError(f"unknown purpose {purpose!r}; expected one of {VALID_PURPOSES}")
    return purpose


def current_consent(events: DataFrame) -> DataFrame:
    """Latest event per (master_patient_id, purpose) by (recorded_at, consent_id); NULL granted reads false.

    The reduction is a plain aggregation, so a very frequent master is combined map-side before the shuffle.
    """
    latest = (
        events.where(F.col("purpose").isin(VALID_PURPOSES))
        .groupBy("master_patient_id", "purpose")
        .agg(F.max(F.struct("recorded_at", "consent_id", "granted")).alias("e"))
    )
    return latest.select(
        "master_patient_id",
        "purpose",
        F.coalesce(F.col("e.granted"), F.lit(False)).alias("granted"),
        F.col("e.recorded_at").alias("recorded_at"),
        F.col("e.consent_id").alias("consent_id"),
    )


def granted_masters(current: DataFrame, purpose: str) -> DataFrame:
    """Master ids whose current state for ``purpose`` is granted."""
    check_purpose(purpose)
    return current.where((F.col("purpose") == purpose) & F.col("granted")).select("master_patient_id").distinct()


def consent_filter(df: DataFrame, current: DataFrame, purpose: str, master_col: str = "master_patient_id"):
    """(visible rows, hidden rows): rows whose master currently grants ``purpose``, and the others."""
    ok = granted_masters(current, purpose).withColumnRenamed("master_patient_id", master_col)
    visible = df.join(ok, master_col, "left_semi")
    hidden = df.join(ok, master_col, "left_anti")
    return visible, hidden


def validate_consent_batch(batch: DataFrame, masters: DataFrame) -> DataFrame:
    """Status per distinct consent_id: unknown_master first, then invalid_purpose, else accepted."""
    known = masters.select("master_patient_id").distinct().withColumn("_known", F.lit(True))
    rows = batch.dropDuplicates(["consent_id"]).join(known, "master_patient_id", "left")
    status = (
        F.when(F.col("_known").isNull(), F.lit("unknown_master"))
        .when(~F.coalesce(F.col("purpose").isin(VALID_PURPOSES), F.lit(False)), F.lit("invalid_purpose"))
        .otherwise(F.lit("accepted"))
    )
    return rows.withColumn("status", status).drop("_known")


def consent_history(events: DataFrame, master_id: str | None = None, limit: int = 200) -> DataFrame:
    """Events once per consent_id, newest first (recorded_at, then consent_id), ranked 1..limit."""
    rows = events if master_id is None else events.where(F.col("master_patient_id") == master_id)
    rows = rows.dropDuplicates(["consent_id"])
    order = [F.col("recorded_at").desc(), F.col("consent_id").desc()]
    top = rows.orderBy(*order).limit(limit)
    # The window runs over at most ``limit`` rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "consent_id", "master_patient_id", "purpose", "granted", "recorded_at")


def search_patients(
    masters: DataFrame, current: DataFrame, search: str = "", purpose: str = "api_access", page: int = 1, page_size: int = 25
) -> DataFrame:
    """One page of consenting masters matching ``search``, with the visible total and the hidden count."""
    check_purpose(purpose)
    page = max(int(page), 1)
    page_size = min(max(int(page_size), 1), 100)
    term = (search or "").strip().lower()
    haystack = F.lower(F.concat_ws(" ", F.coalesce("full_name", F.lit("")), F.coalesce("cin", F.lit("")), "master_patient_id"))
    matches = masters.where(haystack.contains(term)) if term else masters
    visible, hidden = consent_filter(matches, current, purpose)
    counts = visible.agg(F.count(F.lit(1)).alias("n")).first()["n"], hidden.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    order = [F.lower(F.col("full_name")), F.col("master_patient_id")]
    start = (page - 1) * page_size
    rows = visible.orderBy(*order).offset(start).limit(page_size)
    ranked = rows.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + F.lit(start)).cast("long"))
    return ranked.select(
        "position", "master_patient_id", "full_name", "cin", "birth_date", "gender",
        F.lit(counts[0]).cast("long").alias("total"), F.lit(counts[1]).cast("long").alias("hidden"),
    )


def patient_360(
    masters: DataFrame, identity: DataFrame, events: DataFrame, business: DataFrame, current: DataFrame, purpose: str = "research"
) -> DataFrame:
    """Each consenting master with its links, consent history and business record counts."""
    visible, _ = consent_filter(masters, current, purpose)
    shown = visible.select("master_patient_id")
    links = identity.join(shown, "master_patient_id", "left_semi").groupBy("master_patient_id").agg(
        F.sort_array(
            F.collect_list(F.struct("source_system", "source_patient_id", "match_method", "match_score"))
        ).alias("links")
    )
    # Newest first: sort ascending on the negated order keys, then drop them.
    ev = events.dropDuplicates(["consent_id"]).join(shown, "master_patient_id", "left_semi")
    consents = ev.groupBy("master_patient_id").agg(
        F.sort_array(
            F.collect_list(F.struct(F.col("recorded_at").alias("t"), F.col("consent_id").alias("c"),
                                    F.struct("consent_id", "purpose", "granted", "recorded_at").alias("v"))),
            asc=False,
        ).alias("_c")
    ).select("master_patient_id", F.transform("_c", lambda x: x["v"]).alias("consents"))
    counts = business.groupBy("master_patient_id").agg(
        F.count_if(F.col("domain") == "purchase").alias("n_purchases"),
        F.count_if(F.col("domain") == "consultation").alias("n_consultations"),
        F.count_if(F.col("domain") == "exam").alias("n_exams"),
    )
    out = visible.select("master_patient_id", "full_name", "birth_date").join(links, "master_patient_id", "left")
    out = out.join(consents, "master_patient_id", "left").join(counts, "master_patient_id", "left")
    link_type = "array<struct<source_system:string,source_patient_id:string,match_method:string,match_score:double>>"
    consent_type = "array<struct<consent_id:bigint,purpose:string,granted:boolean,recorded_at:timestamp_ntz>>"
    return out.select(
        "master_patient_id",
        "full_name",
        "birth_date",
        F.coalesce("links", F.array().cast(link_type)).alias("links"),
        F.coalesce("consents", F.array().cast(consent_type)).alias("consents"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["n_purchases", "n_consultations", "n_exams"]],
    )


def _users_side(users: DataFrame) -> DataFrame:
    active = users.where(F.col("active")).select("user_id", "username", "role", F.col("api_key_hash").alias("_hash"))
    n = active.count()
    return F.broadcast(active) if n <= BROADCAST_USER_LIMIT else active


def access_decisions(requests: DataFrame, users: DataFrame, current: DataFrame, masters: DataFrame) -> DataFrame:
    """Response status of each distinct request, first applicable rule: 401 key, 403 role, 422 purpose,
    403 consent (with reason), 404 unknown master, else 200."""
    reqs = requests.dropDuplicates(["request_id"]).withColumn("_hash", F.sha2(F.col("api_key"), 256))
    with_user = reqs.join(_users_side(users), "_hash", "left")
    granted = current.where(F.col("granted")).select("master_patient_id", "purpose", F.lit(True).alias("_granted"))
    known = masters.select("master_patient_id").distinct().withColumn("_known", F.lit(True))
    is_detail = F.col("endpoint") == "/patients/{id}"
    is_patients = F.col("endpoint").isin("/patients", "/patients/{id}")
    detail = with_user.where(is_detail)
    other = with_user.where(~is_detail).withColumn("_granted", F.lit(None).cast("boolean")).withColumn("_known", F.lit(None).cast("boolean"))
    detail = detail.join(granted, ["master_patient_id", "purpose"], "left").join(known, "master_patient_id", "left")
    rows = detail.unionByName(other)
    admin_only = (F.col("endpoint") == "/audit") | ((F.col("method") == "POST") & (F.col("endpoint") == "/consents"))
    role_ok = F.when(admin_only, F.col("role") == "admin").otherwise(F.col("role").isin("admin", "analyst"))
    purpose_ok = F.coalesce(F.col("purpose").isin(VALID_PURPOSES), F.lit(False))
    status = (
        F.when(F.col("user_id").isNull(), F.lit(401))
        .when(~role_ok, F.lit(403))
        .when(is_patients & ~purpose_ok, F.lit(422))
        .when(is_detail & F.col("_granted").isNull(), F.lit(403))
        .when(is_detail & F.col("_known").isNull(), F.lit(404))
        .otherwise(F.lit(200))
    )
    consent_refused = (
        F.col("user_id").isNotNull() & role_ok & ~(is_patients & ~purpose_ok) & is_detail & F.col("_granted").isNull()
    )
    reason = F.when(consent_refused, F.concat(F.lit(CONSENT_REFUSAL_PREFIX), F.col("purpose")))
    return rows.select(
        "request_id", "user_id", "username", "endpoint", "method", "purpose",
        status.cast("int").alias("response_status"), reason.alias("refusal_reason"),
        "ip_address", "requested_at",
    )


def audit_rows(decisions: DataFrame, anonymous: str | None = "anonymous") -> DataFrame:
    """Audit log rows of decided requests; an unidentified caller is named ``anonymous``."""
    return decisions.select(
        "request_id", "user_id", F.coalesce("username", F.lit(anonymous)).alias("username"), "endpoint", "method",
        "response_status", "ip_address", "purpose", "refusal_reason", F.col("requested_at").alias("accessed_at"),
    )


def newest_audit(audit: DataFrame, limit: int = 200) -> DataFrame:
    """The newest ``limit`` audit rows by accessed_at, ties by larger request_id, ranked from 1."""
    order = [F.col("accessed_at").desc(), F.col("request_id").desc()]
    top = audit.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "request_id", "user_id", "username", "endpoint", "method", "response_status", "ip_address", "purpose", "accessed_at"
    )


def demo_bucket(col: str = "master_patient_id"):
    """First 8 hex digits of SHA-1 of the id, as a number, modulo 10."""
    return (F.conv(F.substring(F.sha1(F.col(col)), 1, 8), 16, 10).cast("long") % 10).cast("int")


def backfill_consent(masters: DataFrame, events: DataFrame) -> DataFrame:
    """Desired demo grants per master that have no event at all for the (master, purpose) pair."""
    bucketed = masters.select("master_patient_id").distinct().withColumn("bucket", demo_bucket())
    rules = F.array(*[F.struct(F.lit(p).alias("purpose"), F.lit(c).alias("cutoff")) for p, c in DEMO_PURPOSE_CUTOFFS])
    desired = bucketed.select("master_patient_id", "bucket", F.explode(rules).alias("r")).where(
        F.col("bucket") < F.col("r.cutoff")
    ).select("master_patient_id", F.col("r.purpose").alias("purpose"), "bucket")
    seen = events.select("master_patient_id", "purpose").distinct()
    missing = desired.join(seen, ["master_patient_id", "purpose"], "left_anti")
    return missing.select("master_patient_id", "purpose", F.lit(True).alias("granted"), "bucket")


def consent_kpis(events: DataFrame) -> DataFrame:
    """History totals: events, granted events, distinct masters and the grant rate in percent."""
    agg = events.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("granted")).alias("granted_events"),
        F.count_distinct("master_patient_id").alias("patients"),
    )
    rate = F.when(F.col("events") == 0, F.lit(0.0)).otherwise(F.round(100.0 * F.col("granted_events") / F.col("events"), 2))
    return agg.select(
        F.col("events").cast("long"), F.col("granted_events").cast("long"), F.col("patients").cast("long"), rate.alias("grant_rate")
    )


def consent_coverage(masters: DataFrame, current: DataFrame) -> DataFrame:
    """Per valid purpose: masters granting, refusing, never answering, and unknown master ids with a state."""
    ids = masters.select("master_patient_id").distinct().withColumn("_master", F.lit(True))
    purposes = ids.sparkSession.createDataFrame([(p,) for p in VALID_PURPOSES], "purpose string")
    n_masters = ids.count()
    state = current.join(ids, "master_patient_id", "left")
    per = state.groupBy("purpose").agg(
        F.count_if(F.col("_master").isNotNull() & F.col("granted")).alias("granted"),
        F.count_if(F.col("_master").isNotNull() & ~F.col("granted")).alias("refused"),
        F.count_distinct(F.when(F.col("_master").isNull(), F.col("master_patient_id"))).alias("unknown_masters"),
    )
    out = purposes.join(per, "purpose", "left").fillna(0, ["granted", "refused", "unknown_masters"])
    return out.select(
        "purpose",
        F.col("granted").cast("long"),
        F.col("refused").cast("long"),
        (F.lit(n_masters) - F.col("granted") - F.col("refused")).cast("long").alias("no_event"),
        F.col("unknown_masters").cast("long"),
    )


def refusal_summary(decisions: DataFrame) -> DataFrame:
    """Requests and distinct users per (month of request, endpoint, response status)."""
    return decisions.groupBy(
        F.date_format("requested_at", "yyyy-MM").alias("month"), "endpoint", "response_status"
    ).agg(
        F.count_distinct("request_id").cast("long").alias("requests"),
        F.count_distinct("user_id").cast("long").alias("distinct_users"),
    )
