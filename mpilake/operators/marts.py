"""Lake entities and reporting marts: surrogate keys, conformed clinic entities, GOLD events and consent,
business records re-keyed to masters, and the integrity checks of a master-index load.

Child tables are reduced to one row per join key *before* they are joined to encounters, so the fact table
never fans out and no join has to deduplicate afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mpilake.functions import text as T

# Reporting age bands in years, both ends inclusive; ages between bands are 'unknown'.
AGE_BANDS = [
    (0.0, 0.0767, "0-28 j"),
    (0.0795, 0.1616, "29-59 j"),
    (0.1667, 0.9167, "2-11 m"),
    (1.0, 4.0, "1-4 ans"),
    (5.0, 14.0, "5-14 ans"),
    (15.0, 24.0, "15-24 ans"),
    (25.0, 59.0, "25-59 ans"),
    (60.0, 120.0, "60 ans et plus"),
]


def surrogate_ids(id_col, source: str):
    """(source_patient_id, patient_uuid): 'source_' + id, and SHA-256 hex of 'source|' + that. NULL id -> NULL."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    spid = F.when(c.isNotNull(), F.concat(F.lit(source + "_"), c.cast("string")))
    uuid = F.when(spid.isNotNull(), F.sha2(F.concat(F.lit(source + "|"), spid), 256))
    return spid, uuid


def age_years(birth, as_of: str | dt.date):
    b = F.col(birth) if isinstance(birth, str) else birth
    return F.datediff(F.lit(str(as_of)).cast("date"), b) / F.lit(365.25)


def age_band(age, bands=AGE_BANDS):
    a = F.col(age) if isinstance(age, str) else age
    expr = None
    for lo, hi, label in bands:
        cond = (a >= lo) & (a <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("unknown"))


def conform_encounters(visits: DataFrame, source: str = "consultation", table: str = "clinic_visits") -> DataFrame:
    """Encounter entity: hashed patient id, encounter id as text, parsed dates, lineage."""
    _, uuid = surrogate_ids("patient_id", source)
    return visits.select(
        uuid.alias("patient_uuid"),
        F.col("id").cast("string").alias("encounter_id"),
        T.parse_mixed_dates("admission_date").alias("admission_date"),
        T.parse_mixed_dates("discharge_date").alias("discharge_date"),
        T.parse_mixed_dates("create_date").alias("create_date"),
        F.col("visit_type").cast("string").alias("visit_type"),
        F.lit(table).alias("_source_table"),
        F.lit(source).alias("_source_system"),
    )


def person_rows(register: DataFrame, source: str, id_col, name, birth_col: str, sex_col: str) -> DataFrame:
    """One row per patient of a register, as reports show it: smallest name, birth date NULL last, gender."""
    spid, uuid = surrogate_ids("record_id", source)
    rows = register.select(
        (F.col(id_col) if isinstance(id_col, str) else id_col).alias("record_id"),
        name.alias("name"), T.parse_mixed_dates(birth_col).alias("birth_date"), T.gender_fhir(sex_col).alias("gender"),
    )
    best = rows.where(F.col("record_id").isNotNull()).groupBy("record_id").agg(
        F.min(F.struct("name", F.col("birth_date").isNull().alias("nb"), "birth_date", F.col("gender").isNull().alias("ng"), "gender")).alias("p")
    )
    return best.select(
        uuid.alias("patient_uuid"), spid.alias("source_patient_id"), "record_id",
        F.col("p.name").alias("name"), F.col("p.gender").alias("gender"), F.col("p.birth_date").alias("birth_date"),
    )


def clinic_patient_rows(patients: DataFrame, source: str = "consultation") -> DataFrame:
    """One Patient row per clinic patient code."""
    name = T.clean_text(F.concat_ws(" ", F.col("prenom"), F.col("nom")))
    return person_rows(patients, source, "patient_code", name, "date_naiss", "genre").withColumnRenamed("record_id", "patient_code")


def gold_events(
    patients: DataFrame | None,
    visits: DataFrame | None,
    diagnoses: DataFrame | None,
    observations: DataFrame | None,
    decisions: DataFrame | None,
    as_of: str,
    source: str = "consultation",
) -> DataFrame:
    """Reporting fact table: one row per (encounter, distinct diagnosis code of its patient).

    A missing Patient table is fatal; missing child tables count as empty.
    """
    if patients is None:
        raise ValueError("the Patient entity is missing; GOLD cannot be built")
    spark = patients.sparkSession
    if visits is None:
        visits = spark.createDataFrame([], "id bigint, patient_id bigint, admission_date string, discharge_date string, create_date string, visit_type string")
    if diagnoses is None:
        diagnoses = spark.createDataFrame([], "id bigint, patient_id bigint, diagnosis string, diagnosis_code string, category string")
    if observations is None:
        observations = spark.createDataFrame([], "id bigint, patient_id bigint, mortality int, parity int, gravida int, live_births int")

    people = clinic_patient_rows(patients, source)
    if decisions is not None:
        masters = decisions.where(F.col("source_system") == source).select(
            F.col("source_patient_id").alias("_code"), "master_patient_id"
        )
        people = people.join(masters, people["patient_code"].cast("string") == masters["_code"], "left").drop("_code")
    else:
        people = people.withColumn("master_patient_id", F.lit(None).cast("string"))
    _, uuid = surrogate_ids("patient_id", source)
    children = [df.withColumn("patient_uuid", uuid).withColumn(ROW_ID, F.col("id")) for df in (diagnoses, observations)]
    return events_from_entities(people, conform_encounters(visits, source), *children, as_of)


#: Column of stored Condition and Observation rows: the id of the source row.
ROW_ID = "_source_row_id"


def events_from_entities(people: DataFrame, encounters: DataFrame, conditions: DataFrame, observations: DataFrame, as_of: str) -> DataFrame:
    """The reporting fact table from lake entities. ``people`` has one row per patient, with its master.

    Of a patient's conditions with one code, and of its observations, the row with the smallest source row id counts.
    """
    people = people.withColumn("age", age_years("birth_date", as_of))
    people = people.select(
        "patient_uuid", "source_patient_id", "master_patient_id", "name", "gender", "birth_date", "age", age_band("age").alias("age_tranche")
    )
    cond = conditions.where(F.col("patient_uuid").isNotNull()).groupBy("patient_uuid", "diagnosis_code").agg(
        F.min(F.struct(ROW_ID, "category", "diagnosis")).alias("d")
    ).select("patient_uuid", "diagnosis_code", F.col("d.category").alias("category"), F.col("d.diagnosis").alias("diagnosis"))
    measures = ["mortality", "parity", "gravida", "live_births"]
    obs = observations.where(F.col("patient_uuid").isNotNull()).groupBy("patient_uuid").agg(
        F.min(F.struct(ROW_ID, *measures)).alias("o")
    ).select("patient_uuid", *[F.col(f"o.{c}").alias(c) for c in measures])

    gold = encounters.join(people, "patient_uuid", "left").join(cond, "patient_uuid", "left").join(obs, "patient_uuid", "left")
    return gold.select(
        "patient_uuid", "source_patient_id", "master_patient_id", "name", "gender", "birth_date", "age", "age_tranche",
        "encounter_id", "admission_date", "discharge_date", "visit_type", "diagnosis_code", "category", "diagnosis",
        "mortality", "parity", "gravida", "live_births",
    )


GOLD_PARTITION = "admission_month"


def admission_month(date: str = "admission_date"):
    """The month (yyyy-MM) by which GOLD events are stored; NULL without a date."""
    return F.date_format(date, "yyyy-MM")


def publish_gold_events(events: DataFrame, root: str, months: list[str | None] | None = None) -> DataFrame:
    """Write GOLD events laid out by admission month and return the stored table with its month column, which lets
    period filters prune whole folders. With ``months`` only these are replaced, and ``events`` has only their rows."""
    from mpilake.operators.tables import read_parts, replace_parts

    laid_out = events.withColumn(GOLD_PARTITION, admission_month())
    replace_parts(laid_out, root, GOLD_PARTITION, months)
    stored = read_parts(events.sparkSession, root)
    return laid_out.limit(0).withColumn("version", F.lit(None).cast("int")) if stored is None else stored


def representative_uuid():
    """patient_uuid of a canonical record: SHA-256 of 'system|system_id'."""
    return F.sha2(F.concat_ws("|", F.col("source_system"), F.concat_ws("_", F.col("source_system"), F.col("source_patient_id"))), 256)


def gold_consent(decisions: DataFrame, records: DataFrame, events: DataFrame) -> DataFrame:
    """Consent history per master with its creating record as representative; masters without any event get
    one row of NULLs. Events of unknown masters are left out."""
    reps = decisions.where(F.col("method") == "new_master").join(records, ["source_system", "source_patient_id"]).select(
        "master_patient_id", representative_uuid().alias("patient_uuid"), F.col("full_name").alias("name")
    )
    ev = events.dropDuplicates(["consent_id"]).select("master_patient_id", "consent_id", "purpose", "granted", "recorded_at")
    return reps.join(ev, "master_patient_id", "left").select(
        "master_patient_id", "patient_uuid", "name", "consent_id", "purpose", "granted", "recorded_at"
    )


# Business domains: (domain, source system, record id column, patient column)
BUSINESS_DOMAINS = [
    ("purchase", "pharmacy", "purchase_id", "customer_id"),
    ("consultation", "consultation", "id", "patient_id"),
    ("exam", "imaging", "exam_id", "patient_code"),
]


def _as_text(df: DataFrame):
    """The row's columns as text, in one struct."""
    return F.struct(*[F.col(c).cast("string").alias(c) for c in df.columns])


def link_records(frames: dict[str, DataFrame], decisions: DataFrame):
    """(business records, rejects): purchases, visits and exams re-keyed to master ids with the source row as
    JSON; rows whose patient is NULL or unknown go to the rejects with a reason."""
    linked, rejects = [], []
    for domain, system, id_col, patient_col in BUSINESS_DOMAINS:
        # Rows sharing a record id are copies, so one per id is kept (this also collapses exact repeats).
        df = frames[domain].dropDuplicates([id_col])
        keyed = df.select(
            F.lit(domain).alias("domain"),
            F.col(id_col).cast("string").alias("source_record_id"),
            F.lit(system).alias("source_system"),
            F.col(patient_col).cast("string").alias("source_patient_id"),
            _as_text(df).alias("_row"),
        )
        masters = decisions.where(F.col("source_system") == system).select("source_patient_id", "master_patient_id")
        # The JSON object has the non-null columns. It is longer than the row, so it is made once rows need not be moved any more.
        joined = keyed.join(masters, "source_patient_id", "left").withColumn("payload", F.to_json("_row")).drop("_row")
        linked.append(joined.where(F.col("master_patient_id").isNotNull()))
        rejects.append(
            joined.where(F.col("master_patient_id").isNull()).select(
                "domain", "source_record_id", "source_system", "source_patient_id", "payload",
                F.when(F.col("source_patient_id").isNull(), F.lit("missing patient id")).otherwise(F.lit("unknown patient")).alias("reason"),
            )
        )
    out = linked[0].unionByName(linked[1]).unionByName(linked[2])
    bad = rejects[0].unionByName(rejects[1]).unionByName(rejects[2])
    cols = ["domain", "source_record_id", "master_patient_id", "source_system", "source_patient_id", "payload"]
    return out.select(*cols), bad


def integrity_checks(records: DataFrame, decisions: DataFrame, masters: DataFrame, identity: DataFrame, business: DataFrame) -> DataFrame:
    """Expected versus actual counts after a load; ``passed`` when equal."""
    spark = records.sparkSession
    known = masters.select("master_patient_id").distinct()
    values = [
        ("links", records.count(), identity.count()),
        ("masters", decisions.where(F.col("method") == "new_master").count(), masters.count()),
        ("orphan_links", 0, identity.join(known, "master_patient_id", "left_anti").count()),
        ("orphan_business", 0, business.join(known, "master_patient_id", "left_anti").count()),
    ]
    df = spark.createDataFrame(values, "check_name string, expected bigint, actual bigint")
    return df.withColumn("passed", F.col("expected") == F.col("actual"))


def assert_integrity(checks: DataFrame) -> None:
    failed = [r["check_name"] for r in checks.where(~F.col("passed")).collect()]
    if failed:
        raise RuntimeError(f"integrity checks failed: {failed}")


def attach_master(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """Lake patient rows with their master id, method, score and duplicate flag (left join, no row lost)."""
    d = decisions.select(
        "source_system", "source_patient_id", "master_patient_id",
        F.col("method").alias("match_method"), F.col("score").alias("match_score"),
    )
    out = rows.join(d, ["source_system", "source_patient_id"], "left")
    return out.withColumn("is_duplicate", F.col("match_method") != "new_master")
