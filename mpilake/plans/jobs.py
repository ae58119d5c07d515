"""Ready-to-run jobs over a folder of source tables: each takes (spark, tables_dir) and returns a DataFrame.

These are the library's published entry points. They read the named Parquet tables of the folder, build
the plan from the operators with the platform's standard parameters, and return a lazy DataFrame (except
where the job's purpose is to write tables, which it then does).
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mpilake.functions import text as T
from mpilake.operators import canonical as C
from mpilake.operators import evaluation as V
from mpilake.operators import governance as G
from mpilake.operators import harmonize as H
from mpilake.operators import identity as I
from mpilake.operators import marts as M
from mpilake.operators import reports as R
from mpilake.operators import tables as TB
from mpilake.plans.master_index import GOLD_AS_OF, master_index
from mpilake.session import new_work_dir, read_table, stored, table_path
from mpilake.sources import ingest as ING
from mpilake.sources import scans as S

# Report period and parameters of the standard monthly activity report.
REPORT_START, REPORT_END = "2024-01-01", "2024-12-31"


def _distinct_values(spark: SparkSession, tables_dir: str, columns: dict[str, list[str]]) -> DataFrame:
    frames = []
    for table, cols in columns.items():
        df = read_table(spark, tables_dir, table)
        for c in cols:
            frames.append(df.select(F.col(c).cast("string").alias("raw")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


# --- cleaning functions over every raw value -------------------------------------------------------------

_TEXT_COLS = {"pharmacy_patients": ["nom_complet", "adresse", "ville_naissance"], "clinic_patients": ["prenom", "nom", "ville_nai"],
              "imaging_patients": ["patient_name", "birth_place"]}
_NAME_COLS = {"pharmacy_patients": ["nom_complet"], "clinic_patients": ["prenom", "nom"], "imaging_patients": ["patient_name"]}
_CIN_COLS = {"pharmacy_patients": ["cin"], "clinic_patients": ["no_cin"], "imaging_patients": ["cin_number"]}
_PHONE_COLS = {"pharmacy_patients": ["telephone"], "clinic_patients": ["phone_number"], "imaging_patients": ["tel"]}
_SEX_COLS = {"pharmacy_patients": ["sexe"], "clinic_patients": ["genre"], "imaging_patients": ["sex"]}
_BIRTH_COLS = {"pharmacy_patients": ["naissance"], "clinic_patients": ["date_naiss"], "imaging_patients": ["dob"]}


def clean_text(spark, tables_dir):
    return _distinct_values(spark, tables_dir, _TEXT_COLS).select("raw", T.clean_text("raw").alias("cleaned"))


def fold_name_key(spark, tables_dir):
    return _distinct_values(spark, tables_dir, _NAME_COLS).select("raw", T.fold_name_key("raw").alias("folded"))


def clean_national_id(spark, tables_dir):
    return _distinct_values(spark, tables_dir, _CIN_COLS).select("raw", T.clean_national_id("raw").alias("cleaned"))


def clean_phone(spark, tables_dir):
    return _distinct_values(spark, tables_dir, _PHONE_COLS).select("raw", T.clean_phone("raw").alias("cleaned"))


def gender_code(spark, tables_dir):
    return _distinct_values(spark, tables_dir, _SEX_COLS).select("raw", T.gender_code("raw").alias("gender"))


def gender_fhir(spark, tables_dir):
    return _distinct_values(spark, tables_dir, _SEX_COLS).select("raw", T.gender_fhir("raw").alias("gender"))


def parse_mixed_dates(spark, tables_dir):
    return _distinct_values(spark, tables_dir, _BIRTH_COLS).select("raw", T.parse_mixed_dates("raw").alias("parsed"))


def split_name(spark, tables_dir):
    ph = read_table(spark, tables_dir, "pharmacy_patients").select(F.lit("pharmacy").alias("source_system"), F.col("nom_complet").alias("raw"))
    im = read_table(spark, tables_dir, "imaging_patients").select(F.lit("imaging").alias("source_system"), F.col("patient_name").alias("raw"))
    rows = ph.distinct().unionByName(im.distinct())
    f_ph, l_ph = T.split_name("raw")
    f_im, l_im = T.split_name("raw", strip_dots=True)
    is_im = F.col("source_system") == "imaging"
    return rows.select(
        "source_system", "raw", F.when(is_im, f_im).otherwise(f_ph).alias("first_name"), F.when(is_im, l_im).otherwise(l_ph).alias("last_name")
    )


# --- canonical records and identity resolution ------------------------------------------------------------


def canonicalize(spark, tables_dir):
    return master_index(spark, tables_dir).records


def union_sources(spark, tables_dir):
    regs = C.read_registers(spark, tables_dir)
    frames = [C.project_register(df, C.LAYOUTS[s], C.LAYOUTS[s].table) for s, df in regs.items()]
    return H.union_sources(frames)


def resolve_identities(spark, tables_dir):
    return master_index(spark, tables_dir).decisions


def resolve_phone_profile(spark, tables_dir):
    return master_index(spark, tables_dir, I.PHONE_PROFILE).decisions


def block_candidates(spark, tables_dir):
    return I.block_candidates(master_index(spark, tables_dir).records).select(
        "earlier_source_system", "earlier_id", "later_source_system", "later_id", "block", "name_sim"
    )


def score_pairs(spark, tables_dir):
    return I.score_pairs(master_index(spark, tables_dir).records)


def block_sizes(spark, tables_dir):
    return I.block_sizes(master_index(spark, tables_dir).records)


def probable_matches(spark, tables_dir):
    return I.probable_matches(master_index(spark, tables_dir).records)


def strong_id_match(spark, tables_dir):
    return I.strong_id_match(master_index(spark, tables_dir).records)


def exact_clusters(spark, tables_dir):
    return I.exact_clusters(master_index(spark, tables_dir).records)


def resolve_by_anchor(spark, tables_dir):
    return I.resolve_by_anchor(master_index(spark, tables_dir).records)


def master_ids(spark, tables_dir):
    return I.master_ids(master_index(spark, tables_dir).records)


def golden_records(spark, tables_dir):
    return master_index(spark, tables_dir).golden


def identity_map(spark, tables_dir):
    """Identity map rows, upserted into the identity map table of this run's work folder."""
    idx = master_index(spark, tables_dir)
    root = new_work_dir(spark, "identity-map")
    return TB.upsert(root, idx.identity, ["source_system", "source_patient_id"])


# --- governance -------------------------------------------------------------------------------------------


def current_consent(spark, tables_dir):
    return G.current_consent(read_table(spark, tables_dir, "consent_events"))


def consent_filter(spark, tables_dir):
    """Masters consenting to research; the number of hidden masters is reported through the library logger."""
    idx = master_index(spark, tables_dir)
    visible, hidden = G.consent_filter(idx.golden, idx.current_consent, "research")
    logging.getLogger("mpilake").info("consent filter (research): %d rows hidden", hidden.count())
    return visible


def record_consent(spark, tables_dir):
    """Validate the consent events as an incoming batch; append accepted ones to a history table and write
    the rejected ones to a rejects table (both in this run's work folder)."""
    idx = master_index(spark, tables_dir)
    statuses = G.validate_consent_batch(idx.consent_events, idx.golden).checkpoint(eager=True)
    root = new_work_dir(spark, "consent")
    accepted = statuses.where(F.col("status") == "accepted").drop("status")
    TB.insert_if_absent(f"{root}/history", accepted, ["consent_id"])
    TB.publish(statuses.where(F.col("status") != "accepted"), f"{root}/rejects")
    return statuses.select("consent_id", "master_patient_id", "purpose", "status")


def consent_history(spark, tables_dir):
    return G.consent_history(read_table(spark, tables_dir, "consent_events"), "PAT-0001", 200)


def search_patients(spark, tables_dir):
    idx = master_index(spark, tables_dir)
    return G.search_patients(idx.golden, idx.current_consent, search="ra", purpose="api_access", page=2, page_size=25)


def patient_360(spark, tables_dir):
    idx = master_index(spark, tables_dir)
    return G.patient_360(idx.golden, idx.identity, idx.consent_events, idx.business, idx.current_consent, "research")


def _decisions(spark, tables_dir):
    idx = master_index(spark, tables_dir)
    return G.access_decisions(read_table(spark, tables_dir, "access_requests"), read_table(spark, tables_dir, "api_users"),
                              idx.current_consent, idx.golden)


def access_decisions(spark, tables_dir):
    return _decisions(spark, tables_dir).select(
        "request_id", "user_id", "username", "endpoint", "method", "purpose", "response_status", "refusal_reason"
    )


def audit_trail(spark, tables_dir):
    """Append every decided request to the audit log (this run's work folder) and read back the newest 200."""
    rows = G.audit_rows(_decisions(spark, tables_dir))
    log = TB.insert_if_absent(new_work_dir(spark, "audit"), rows, ["request_id"])
    return G.newest_audit(log, 200)


def backfill_consent(spark, tables_dir):
    """Missing demo grants; they are appended to a copy of the history with fresh consent ids."""
    idx = master_index(spark, tables_dir)
    seeds = G.backfill_consent(idx.golden, idx.consent_events).checkpoint(eager=True)
    start = idx.consent_events.agg(F.coalesce(F.max("consent_id"), F.lit(0))).first()[0]
    from mpilake.operators.numbering import dense_number

    fresh = dense_number(seeds, ["master_patient_id", "purpose"], "_n").select(
        (F.col("_n") + F.lit(start)).alias("consent_id"), "master_patient_id", "purpose", "granted",
        F.current_timestamp().cast("timestamp_ntz").alias("recorded_at"),
    )
    TB.insert_if_absent(new_work_dir(spark, "consent-backfill"), idx.consent_events.unionByName(fresh), ["consent_id"])
    return seeds


def consent_kpis(spark, tables_dir):
    return G.consent_kpis(read_table(spark, tables_dir, "consent_events"))


def consent_coverage(spark, tables_dir):
    idx = master_index(spark, tables_dir)
    return G.consent_coverage(idx.golden, idx.current_consent)


def refusal_summary(spark, tables_dir):
    return G.refusal_summary(_decisions(spark, tables_dir))


# --- harmonisation ----------------------------------------------------------------------------------------

SOURCE_TABLES = {
    "pharmacy": ["pharmacy_patients", "pharmacy_purchases"],
    "consultation": ["clinic_patients", "clinic_visits", "clinic_diagnoses", "clinic_observations"],
    "imaging": ["imaging_patients", "imaging_exams"],
}
MAIN_TABLES = {"pharmacy": "pharmacy_patients", "consultation": "clinic_patients", "imaging": "imaging_patients"}
ENTITY_MAPPING = {"clinic_visits": "Encounter", "clinic_diagnoses": "Condition", "clinic_observations": "Observation"}


def _catalog(spark, tables_dir):
    tables = {(s, t): read_table(spark, tables_dir, t) for s, ts in SOURCE_TABLES.items() for t in ts}
    return H.catalog_of(spark, tables)


def classify_tables(spark, tables_dir):
    cat = _catalog(spark, tables_dir)
    mains = spark.createDataFrame(list(MAIN_TABLES.items()), "source string, main_table string")
    mapping = spark.createDataFrame([(s, t, ENTITY_MAPPING[t]) for s, ts in SOURCE_TABLES.items() for t in ts if t in ENTITY_MAPPING],
                                    "source string, table_name string, entity string")
    return H.classify_tables(cat, mains, mapping)


def detect_keys(spark, tables_dir):
    return H.detect_keys(_catalog(spark, tables_dir)).drop("source")


def match_columns(spark, tables_dir):
    cat = _catalog(spark, tables_dir)
    entities = classify_tables(spark, tables_dir).where(F.col("entity") != "ignored")
    return H.match_columns(cat, entities).drop("source")


def conform_entity(spark, tables_dir):
    return M.conform_encounters(read_table(spark, tables_dir, "clinic_visits"))


def surrogate_key(spark, tables_dir):
    frames = []
    for table, row_col, id_col in [("clinic_patients", "patient_code", "patient_code"), ("clinic_visits", "id", "patient_id"),
                                   ("clinic_diagnoses", "id", "patient_id"), ("clinic_observations", "id", "patient_id")]:
        spid, uuid = M.surrogate_ids(id_col, "consultation")
        frames.append(read_table(spark, tables_dir, table).select(
            F.lit(table).alias("table_name"), F.col(row_col).cast("long").alias("row_id"), spid.alias("source_patient_id"), uuid.alias("patient_uuid")
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.dropDuplicates(["table_name", "row_id"])


def age_bands(spark, tables_dir):
    rows = read_table(spark, tables_dir, "clinic_patients").select("patient_code", T.parse_mixed_dates("date_naiss").alias("birth_date")).distinct()
    age = M.age_years("birth_date", "2025-12-31")
    return rows.select("patient_code", "birth_date", age.alias("age"), M.age_band(age).alias("age_tranche"))


def dominant_date_format(spark, tables_dir):
    rows = []
    for table, cols in _BIRTH_COLS.items():
        df = read_table(spark, tables_dir, table)
        for c in cols:
            fmt, votes, n = H.dominant_date_format(df, c)
            rows.append((table, c, fmt, votes, n))
    return spark.createDataFrame(rows, "table_name string, column_name string, chosen_format string, votes bigint, n_values bigint")


def flag_duplicates(spark, tables_dir):
    rows = union_sources(spark, tables_dir)
    return H.flag_duplicates(rows).select("source_system", "source_patient_id", "full_name", "birth_date", "gender", "group_size", "is_duplicate")


def fk_enrich(spark, tables_dir):
    visits = read_table(spark, tables_dir, "clinic_visits")
    patients = read_table(spark, tables_dir, "clinic_patients")
    return H.fk_enrich(visits, "patient_id", patients, "date_naiss", target_key="patient_code")


def discover_join_key(spark, tables_dir):
    names = ["clinic_visits", "clinic_observations", "clinic_diagnoses"]
    rows = []
    for i, left in enumerate(names):
        for right in names[i + 1:]:
            key, n, action = H.discover_join_key(read_table(spark, tables_dir, left), read_table(spark, tables_dir, right))
            rows.append((left, right, key, n, action))
    return spark.createDataFrame(rows, "left_table string, right_table string, key_column string, common_values bigint, action string")


def merge_fragments(spark, tables_dir):
    left = read_table(spark, tables_dir, "clinic_patients").select("patient_code", "prenom", "nom", "date_naiss")
    right = read_table(spark, tables_dir, "clinic_observations").withColumnRenamed("patient_id", "patient_code")
    return H.merge_fragments(left, right, "patient_code")


def attach_master(spark, tables_dir):
    idx = master_index(spark, tables_dir)
    return M.attach_master(union_sources(spark, tables_dir), idx.decisions).select(
        "source_system", "source_patient_id", "full_name", "birth_date", "master_patient_id", "match_method", "match_score", "is_duplicate"
    )


# --- marts and reports ------------------------------------------------------------------------------------


def link_records(spark, tables_dir):
    """Business records re-keyed to masters, inserted into this run's business table; orphans written to a
    rejects table with their reason."""
    idx = master_index(spark, tables_dir)
    business, rejects = idx.linked
    root = new_work_dir(spark, "business")
    TB.publish(rejects, f"{root}/rejects")
    return TB.insert_if_absent(f"{root}/records", business, ["domain", "source_record_id"])


def gold_events(spark, tables_dir):
    """GOLD events, published (laid out by admission month) as a new version in this run's work folder."""
    events = master_index(spark, tables_dir).gold_events
    return M.publish_gold_events(events, new_work_dir(spark, "gold-events")).select(*events.columns)


def gold_consent(spark, tables_dir):
    idx = master_index(spark, tables_dir)
    return TB.publish(M.gold_consent(idx.decisions, idx.records, idx.consent_events), new_work_dir(spark, "gold-consent"))


def integrity_check(spark, tables_dir):
    idx = master_index(spark, tables_dir)
    checks = M.integrity_checks(idx.records, idx.decisions, idx.golden, idx.identity, idx.business)
    M.assert_integrity(checks)
    return checks


def _period(spark, tables_dir, start=REPORT_START, end=REPORT_END, sex=None):
    """Clinic events of a period. These reports name no master, so identities are not resolved, and the
    period filter reaches the visits before they are joined."""
    clinic = [read_table(spark, tables_dir, t) for t in ("clinic_patients", "clinic_visits", "clinic_diagnoses", "clinic_observations")]
    return R.report_filter(M.gold_events(*clinic, decisions=None, as_of=GOLD_AS_OF), start, end, sex)


def report_filter(spark, tables_dir):
    rows = _period(spark, tables_dir, "2024-01-01", "2024-06-30", "female")
    return rows.select("encounter_id", "diagnosis_code", "admission_date", "gender", "patient_uuid")


def admissions_summary(spark, tables_dir):
    return R.admissions_summary(_period(spark, tables_dir))


def top_diagnoses(spark, tables_dir):
    return R.top_diagnoses(_period(spark, tables_dir), 5)


def diagnosis_age_heatmap(spark, tables_dir):
    return R.diagnosis_age_heatmap(_period(spark, tables_dir), 15)


def diagnosis_list(spark, tables_dir):
    return R.diagnosis_list(_period(spark, tables_dir), page=2, page_size=20)


def morbidity_mortality(spark, tables_dir):
    return R.morbidity_mortality(_period(spark, tables_dir))


def maternity_monthly(spark, tables_dir):
    return R.maternity_monthly(_period(spark, tables_dir))


def consented_admissions_summary(spark, tables_dir):
    idx = master_index(spark, tables_dir)
    period = R.report_filter(idx.gold_events, REPORT_START, REPORT_END)
    visible, hidden = G.consent_filter(period, idx.current_consent, "research")
    n_hidden = hidden.count()
    return R.admissions_summary(visible).withColumn("hidden_rows", F.lit(n_hidden).cast("long"))


def monthly_activity_report(spark, tables_dir, start: str = REPORT_START, end: str = REPORT_END, sex: str | None = None):
    """The whole monthly activity report as one long table: section, row label, measure, value."""
    rows = stored(_period(spark, tables_dir, start, end, sex), "report-period")
    parts = []
    head = R.admissions_summary(rows)
    parts.append(head.select(F.lit("headline").alias("section"), F.lit("period").alias("item"),
                             F.expr("stack(3, 'admissions', cast(admissions as double), 'infant_mortality_pct', infant_mortality_pct, "
                                    "'maternal_mortality_pct', maternal_mortality_pct) as (measure, value)")))
    top = R.top_diagnoses(rows, 5)
    parts.append(top.select(F.lit("top_diagnoses").alias("section"), F.concat_ws(" ", "diagnosis_code", "diagnosis").alias("item"),
                            F.lit("n").alias("measure"), F.col("n").cast("double").alias("value")))
    heat = R.heatmap_long(R.diagnosis_age_heatmap(rows, 15))
    parts.append(heat.select(F.lit("age_heatmap").alias("section"), F.concat_ws(" ", "diagnosis_code", "diagnosis").alias("item"),
                             F.col("bucket").alias("measure"), F.col("cases").cast("double").alias("value")))
    mm = R.morbidity_mortality(rows)
    parts.append(mm.select(F.lit("mortality").alias("section"), F.concat_ws(" ", "category", "diagnosis_code", "diagnosis").alias("item"),
                           F.expr("stack(3, 'cases', cast(cases as double), 'deaths', cast(deaths as double), 'fatality_pct', fatality_pct) as (measure, value)")))
    mat = R.maternity_monthly(rows)
    parts.append(mat.select(F.lit("maternity").alias("section"), F.coalesce("month", F.lit("total")).alias("item"),
                            F.expr("stack(4, 'admissions', cast(admissions as double), 'deliveries', cast(deliveries as double), "
                                   "'maternal_deaths', cast(maternal_deaths as double), 'live_births', cast(live_births as double)) as (measure, value)")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_kpis(spark, tables_dir):
    return R.duplicate_kpis(attach_master(spark, tables_dir))


def match_method_share(spark, tables_dir):
    return R.match_method_share(attach_master(spark, tables_dir))


def duplicate_rate_by_source(spark, tables_dir):
    return R.duplicate_rate_by_source(master_index(spark, tables_dir).decisions)


def platform_counts(spark, tables_dir):
    idx = master_index(spark, tables_dir)
    envelopes = raw_envelope(spark, tables_dir)
    by_domain = {r["domain"]: r["n"] for r in idx.business.groupBy("domain").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [
        ("raw_patient_records", envelopes.count()),
        ("master_patients", idx.golden.count()),
        ("patient_identity_links", idx.identity.count()),
        ("purchase_records", by_domain.get("purchase", 0)),
        ("consultation_records", by_domain.get("consultation", 0)),
        ("imaging_records", by_domain.get("exam", 0)),
    ]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def master_activity_summary(spark, tables_dir):
    idx = master_index(spark, tables_dir)
    return R.master_activity_summary(idx.identity, idx.business, idx.activity_date())


# --- evaluation -------------------------------------------------------------------------------------------


def pairwise_metrics(spark, tables_dir):
    idx = master_index(spark, tables_dir)
    return V.pairwise_metrics(idx.decisions, read_table(spark, tables_dir, "linkage_truth"))


def metrics_breakdown(spark, tables_dir):
    idx = master_index(spark, tables_dir)
    return V.metrics_breakdown(idx.decisions, read_table(spark, tables_dir, "linkage_truth"))


def linkage_evaluation_run(spark, tables_dir):
    idx = master_index(spark, tables_dir)
    truth = read_table(spark, tables_dir, "linkage_truth")
    overall = V.pairwise_metrics(idx.decisions, truth).select(
        F.lit("all").alias("slice_kind"), F.lit("all").alias("slice_value"), "tp", "fp", "fn", "precision", "recall", "f1"
    )
    return overall.unionByName(V.metrics_breakdown(idx.decisions, truth))


def compare_runs(spark, tables_dir):
    idx = master_index(spark, tables_dir)
    right = I.resolve_by_anchor(idx.records)
    return V.compare_runs(idx.decisions, right, ["source_system", "source_patient_id"], ["master_patient_id", "method", "score"], {"score": 3})


# --- sources and sinks ------------------------------------------------------------------------------------


def csv_scan(spark, tables_dir):
    """The pharmacy register read as an all-text export tagged with its source system and file name."""
    return S.register_scan(spark, table_path(tables_dir, "pharmacy_patients"), "pharmacy", fmt="parquet")


def lake_scan(spark, tables_dir):
    """Two lake tables in one listing: the purchases opened by their source-qualified catalog name, after
    landing in this run's raw folder, and the visits by storage path, with softened column types."""
    ING.land_tables(spark, {("pharmacy", "pharmacy_purchases"): lambda: read_table(spark, tables_dir, "pharmacy_purchases")},
                    new_work_dir(spark, "raw"))
    purchases = S.lake_scan(spark, "pharmacy_purchases", source="pharmacy", soften=True)
    visits = S.lake_scan(spark, "clinic_visits", path=table_path(tables_dir, "clinic_visits"), soften=True)
    return purchases.withColumn("table_name", F.lit("pharmacy_purchases")).unionByName(
        visits.withColumn("table_name", F.lit("clinic_visits")), allowMissingColumns=True)


def raw_envelope(spark, tables_dir):
    """Raw envelopes of the three registers, inserted (first write wins) into this run's envelope table."""
    regs = C.read_registers(spark, tables_dir)
    frames = [ING.raw_envelope(df, s, C.LAYOUTS[s].id_col, C.LAYOUTS[s].table) for s, df in regs.items()]
    batch = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return TB.insert_if_absent(new_work_dir(spark, "raw-envelopes"), batch, ["source_system", "source_patient_id"])


def _source_tables(spark, tables_dir):
    return {(s, t): partial(read_table, spark, tables_dir, t) for s, ts in SOURCE_TABLES.items() for t in ts}


def raw_landing(spark, tables_dir):
    landed = ING.land_tables(spark, _source_tables(spark, tables_dir), new_work_dir(spark, "raw"))
    return ING.landing_frame(spark, landed)


def extract_report(spark, tables_dir):
    landed = ING.land_tables(spark, _source_tables(spark, tables_dir), new_work_dir(spark, "raw"), catalog=False)
    return ING.extract_report(spark, landed)


def file_fingerprint(spark, tables_dir):
    paths = [table_path(tables_dir, t) for t in ["pharmacy_patients", "pharmacy_purchases", "imaging_patients", "imaging_exams"]]
    return ING.file_fingerprint(spark, paths)


def source_catalog(spark, tables_dir):
    clinic = ["clinic_patients", "clinic_visits", "clinic_diagnoses", "clinic_observations"]
    rows = [(t, f.name) for t in clinic for f in read_table(spark, tables_dir, t).schema.fields]
    catalog = spark.createDataFrame(rows, "table_name string, column_name string")
    fks = spark.createDataFrame([(t, "clinic_patients") for t in clinic[1:]], "table_name string, referenced_table string")
    return S.source_catalog(catalog, fks, "clinic_visits", ["clinic_observations"])


def table_publish(spark, tables_dir):
    """Canonical records published as a table, then republished from that table itself."""
    root = new_work_dir(spark, "published")
    first = TB.publish(master_index(spark, tables_dir).records, root, name="canonical_patients")
    TB.publish(first, root, name="canonical_patients")
    return TB.read_current(spark, root)


# --- whole pipelines --------------------------------------------------------------------------------------


def raw_zone_extract(spark, tables_dir):
    """Extraction job, default (full) run mode, into a fresh lake folder."""
    from mpilake.plans import pipelines as P

    return P.raw_zone_extract(spark, tables_dir, new_work_dir(spark, "lake"))


def silver_build(spark, tables_dir):
    from mpilake.plans import pipelines as P

    return P.silver_build(spark, lambda t: read_table(spark, tables_dir, t), new_work_dir(spark, "lake"))


def gold_build(spark, tables_dir):
    """SILVER tables written from the raw ones, then GOLD events and consent built from them."""
    from mpilake.plans import pipelines as P

    lake, idx = new_work_dir(spark, "lake"), master_index(spark, tables_dir)
    P.silver_build(spark, lambda t: read_table(spark, tables_dir, t), lake, decisions=idx.decisions)
    return P.gold_build(spark, lake, idx.consent_events)


def mpi_load(spark, tables_dir):
    from mpilake.plans import pipelines as P

    return P.mpi_load(spark, tables_dir, new_work_dir(spark, "mpi"))


def lake_resume_run(spark, tables_dir):
    """The lake run stopped after the SILVER step, then resumed; returns the resulting GOLD events."""
    from mpilake.plans import pipelines as P

    root = new_work_dir(spark, "lake")
    P.lake_run(spark, tables_dir, root, resume=True, stop_after="silver_build")
    gold = P.lake_run(spark, tables_dir, root, resume=True)
    return gold.select("encounter_id", "diagnosis_code", "patient_uuid", "master_patient_id", "admission_date", "mortality")


# --- streams ----------------------------------------------------------------------------------------------


def consent_state_stream(spark, tables_dir):
    from mpilake.streaming import jobs as ST

    path = table_path(tables_dir, "consent_events")
    events = ST.open_stream(spark, path, spark.read.parquet(path).schema)
    root = new_work_dir(spark, "consent-stream")
    return ST.consent_state_stream(events, f"{root}/state-log", f"{root}/checkpoint")


def access_audit_stream(spark, tables_dir):
    from mpilake.streaming import jobs as ST

    idx = master_index(spark, tables_dir)
    path = table_path(tables_dir, "access_requests")
    requests = ST.open_stream(spark, path, spark.read.parquet(path).schema)
    root = new_work_dir(spark, "audit-stream")
    audit = ST.access_audit_stream(requests, read_table(spark, tables_dir, "api_users"), idx.current_consent, idx.golden,
                                   f"{root}/audit", f"{root}/checkpoint")
    return audit.select("request_id", "user_id", "username", "endpoint", "response_status", "ip_address", "accessed_at")


def hourly_access_counts_stream(spark, tables_dir):
    from mpilake.streaming import jobs as ST

    path = table_path(tables_dir, "access_requests")
    requests = ST.open_stream(spark, path, spark.read.parquet(path).schema)
    root = new_work_dir(spark, "hourly-stream")
    return ST.hourly_access_counts_stream(requests, f"{root}/counts", f"{root}/checkpoint")


def patient_arrival_matching(spark, tables_dir):
    """Canonical records arrive one source register at a time, in any number of files, and each arrival is
    matched by the stream going on from its checkpoint."""
    from mpilake.streaming import jobs as ST

    records = master_index(spark, tables_dir).records
    root = new_work_dir(spark, "arrivals")
    for system in C.LAYOUTS:
        records.where(F.col("source_system") == system).write.parquet(f"{root}/inbox/{C.SOURCE_RANK[system]}-{system}")
        decisions = ST.patient_arrival_matching(ST.open_stream(spark, f"{root}/inbox/*", records.schema), f"{root}/decisions", f"{root}/checkpoint")
    return decisions


def split_into_sources(spark, tables_dir):
    """Each customer is one clean person (ground truth = c_custkey), placed into the three sources."""
    people = read_table(spark, tables_dir, "customer").select(F.col("c_custkey").alias("ground_truth_id"))
    return V.split_into_sources(people, seed=42)


def source_freshness(spark, tables_dir):
    """Freshness per source from the batch ledger left by an extraction run of the file sources."""
    from mpilake.plans import pipelines as P

    root = new_work_dir(spark, "lake")
    P.raw_zone_extract(spark, tables_dir, root, source_tables={s: SOURCE_TABLES[s] for s in sorted(P.FILE_SOURCES)})
    return ING.source_freshness(TB.read_current(spark, f"{root}/ledger"))


def diagnosis_heatmap_long(spark, tables_dir):
    """The 2024 age heatmap in long form: one row per (diagnosis, age bucket) with its cases."""
    return R.heatmap_long(R.diagnosis_age_heatmap(_period(spark, tables_dir), 15))


def lake_zone_status(spark, tables_dir):
    """Status and last sync of each lake zone after a run stopped once the SILVER step finished."""
    from mpilake.plans import pipelines as P

    root = new_work_dir(spark, "lake")
    P.lake_run(spark, tables_dir, root, stop_after="silver_build")
    return P.zone_status(spark, root)


def silver_table_counts(spark, tables_dir):
    """Rows per source table in the conformed SILVER entities (patients, encounters, conditions, observations)."""
    patients = union_sources(spark, tables_dir).select(F.col("source_file").alias("_source_table"))
    child = [
        H.conform_entity(read_table(spark, tables_dir, t), e, {}, "consultation", t, "patient_id").select("_source_table")
        for t, e in ENTITY_MAPPING.items()
    ]
    rows = patients
    for c in child:
        rows = rows.unionByName(c)
    return rows.groupBy("_source_table").agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def clinic_visit_observations(spark, tables_dir):
    """Clinic visits combined with observations through the discovered shared key (a left join when the key
    links them, else a union)."""
    return H.join_or_union(read_table(spark, tables_dir, "clinic_visits"), read_table(spark, tables_dir, "clinic_observations"))


def lab_positivity(spark, tables_dir):
    """Positivity per laboratory exam; results that are doubtful or not yet validated count as tests only."""
    rows = read_table(spark, tables_dir, "lab_results").distinct()
    return R.lab_positivity(rows.select(
        T.clean_text("exam").alias("exam"), F.col("patient_id").alias("patient_key"),
        T.parse_mixed_dates("exam_date").alias("test_date"), _is_positive("result").alias("positive"),
    ))


def malaria_kpis(spark, tables_dir):
    """Monthly malaria indicators of the test register; tests without a readable date count in the total only."""
    rows = read_table(spark, tables_dir, "malaria_tests").distinct()
    return R.malaria_kpis(rows.select(
        F.date_format(T.parse_mixed_dates("test_date"), "yyyy-MM").alias("month"),
        F.lower(T.clean_text("method")).alias("method"), _is_positive("result").alias("positive"),
        F.coalesce("treated", F.lit(False)).alias("treated"),
    ))


def _is_positive(result: str):
    return F.lower(T.clean_text(result)) == "positif"


def merge_conflicts(spark, tables_dir):
    """Masters whose records contradict each other, for a data steward to confirm or split."""
    idx = master_index(spark, tables_dir)
    return I.merge_conflicts(idx.decisions, idx.records)


def match_threshold_curve(spark, tables_dir):
    """Precision and recall of identity resolution at match thresholds from 0.60 to 0.95."""
    truth = read_table(spark, tables_dir, "linkage_truth")
    return V.threshold_curve(master_index(spark, tables_dir).records, truth, list(range(60, 100, 5)))


def data_quality_report(spark, tables_dir):
    """How much of each register's identity data is missing, unusable or suspiciously repeated."""
    return C.quality_report(C.read_registers(spark, tables_dir))


def linked_encounters_build(spark, tables_dir):
    """The Encounter entity of purchases, visits and exams, each tied to its patient."""
    from mpilake.plans import pipelines as P

    out = P.linked_encounters(spark, lambda t: read_table(spark, tables_dir, t), new_work_dir(spark, "encounters"))
    return out.select("source_system", "encounter_id", "patient_uuid", "admission_date", "discharge_date", "create_date", "visit_type", "patient_known")
