"""Whole jobs of the platform: extract to the raw zone, conform to SILVER, publish GOLD, load the master
index, and run the lake end to end with resume.

Every job writes new table versions (see ``mpilake.operators.tables``) under a lake root folder, so a rerun
or a restart after a failure never leaves a half-written table behind, and finished steps are recorded in a
small state table so a resumed run skips them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mpilake.operators import canonical as C
from mpilake.operators import harmonize as H
from mpilake.operators import identity as I
from mpilake.operators import marts as M
from mpilake.operators import tables as TB
from mpilake.plans.master_index import GOLD_AS_OF
from mpilake.session import read_table, table_path
from mpilake.sources import ingest as ING
from mpilake.sources import scans as S

SOURCE_TABLES = {
    "pharmacy": ["pharmacy_patients", "pharmacy_purchases"],
    "consultation": ["clinic_patients", "clinic_visits", "clinic_diagnoses", "clinic_observations"],
    "imaging": ["imaging_patients", "imaging_exams"],
}
# Sources exported as files (read as all-text rows); the others are relational (read with their types).
FILE_SOURCES = {"pharmacy", "imaging"}
# Each source's patient register, and the tables explicitly assigned to a lake entity.
MAIN_TABLES = {"pharmacy": "pharmacy_patients", "consultation": "clinic_patients", "imaging": "imaging_patients"}
ENTITY_MAPPING = {"clinic_visits": "Encounter", "clinic_diagnoses": "Condition", "clinic_observations": "Observation"}


def _read_source(spark: SparkSession, tables_dir: str, source: str, table: str) -> DataFrame:
    if source in FILE_SOURCES:
        df = S.register_scan(spark, table_path(tables_dir, table), source, fmt="parquet").drop("source_system", "source_file")
    else:
        df = read_table(spark, tables_dir, table)
    for col in H.BIRTH_DATE_HINTS:
        if col in df.columns:
            fmt, _, _ = H.dominant_date_format(df, col)
            df = H.rewrite_dates(df, col, fmt)
    return df


def raw_zone_extract(spark: SparkSession, tables_dir: str, lake_root: str, run_mode: str | None = None,
                     config_mode: str = "incremental", run_id: str | None = None,
                     source_tables: dict[str, list[str]] = SOURCE_TABLES) -> DataFrame:
    """Extract every configured table whose input changed (or all, in full mode) into ``raw/<source>/<table>``.

    The batch ledger is appended after each landed table under the run's id. A restart with the same
    ``run_id`` passes over tables that this run has landed already (reason 'landed'), in any mode, unless
    their input changed since. Skipped tables report their row count from the ledger. A table that fails is
    reported as 'error' and the others still land. Returns source, table_name, extracted, reason, row_count,
    status; the stored report also has each table's columns, sample rows and path or error.
    """
    run_id = run_id or uuid.uuid4().hex
    ledger_root = f"{lake_root}/ledger"
    ledger = TB.read_current(spark, ledger_root, ING.LEDGER_SCHEMA)
    signed = {(s, t): ING.table_signature(spark, table_path(tables_dir, t)) for s, ts in source_tables.items() for t in ts}
    fingerprints = spark.createDataFrame([(*k, sig) for k, (sig, _) in signed.items()], "source string, table_name string, signature string")
    config = spark.createDataFrame([(s, config_mode) for s in source_tables], "source string, mode string")
    plan = {(r["source"], r["table_name"]): (r["extract"], r["reason"])
            for r in ING.incremental_ingest(fingerprints, ledger, run_mode, config).collect()}
    last = {(r["source"], r["table_name"]): r for r in ING.latest_ledger(ledger).collect()}
    tables, steps = [], []
    for (source, table), (extract, reason) in sorted(plan.items()):
        signature, size = signed[(source, table)]
        former = last.get((source, table))
        if former is not None and former["batch_id"] == run_id and former["signature"] == signature:
            extract, reason = False, "landed"
        if extract:
            landed = ING.land_tables(spark, {(source, table): lambda: _read_source(spark, tables_dir, source, table)}, f"{lake_root}/raw")[0]
        else:
            landed = {"source": source, "table_name": table, "row_count": former["row_count"], "status": "skipped", "path": former["path"]}
        if landed["status"] == "ok":
            result = spark.createDataFrame(
                [(source, table, run_id, signature, size, landed["row_count"], dt.datetime.now(), landed["path"], True)],
                "source string, table_name string, batch_id string, signature string, size bigint, row_count bigint, "
                "extracted_at timestamp, path string, success boolean",
            )
            ledger = TB.publish(ING.update_ledger(ledger, result), ledger_root)
        tables.append(landed)
        steps.append((source, table, extract, reason))
    taken = spark.createDataFrame(steps, "source string, table_name string, extracted boolean, reason string")
    report = TB.publish(ING.extract_report(spark, tables).join(taken, ["source", "table_name"]), f"{lake_root}/reports")
    return report.select("source", "table_name", "extracted", "reason", "row_count", "status")


def raw_reader(spark: SparkSession, lake_root: str):
    """Reader of landed raw tables by table name."""
    names = {t: s for s, ts in SOURCE_TABLES.items() for t in ts}

    def read(table: str) -> DataFrame:
        return spark.read.parquet(f"{lake_root}/raw/{names[table]}/{table}")

    return read


def conform_children(spark: SparkSession, read) -> dict[str, DataFrame]:
    """Encounter, Condition and Observation entities of the configured source tables."""
    tables = {(s, t): read(t) for s, ts in SOURCE_TABLES.items() for t in ts}
    mapping = {(s, t): ENTITY_MAPPING[t] for s, t in tables if t in ENTITY_MAPPING}
    return conform_tables(spark, tables, MAIN_TABLES, mapping)


def conform_tables(spark: SparkSession, tables: dict[tuple[str, str], DataFrame], main_tables: dict[str, str],
                   mapping: dict[tuple[str, str], str], patient_links: dict[tuple[str, str], str] | None = None,
                   columns: dict[tuple[str, str], dict[str, str]] | None = None) -> dict[str, DataFrame]:
    """Entities other than Patient from (source, table) frames, driven by metadata: tables are assigned by
    the classification rules and their fields by the column matcher. The column that links a table to its
    patient is the one in ``patient_links``, else the one that key detection finds. A table in ``columns`` has just
    these fields, from these columns. Tables of one entity are unioned."""
    catalog = H.catalog_of(spark, tables)
    mains = spark.createDataFrame(list(main_tables.items()), "source string, main_table string")
    classes = H.classify_tables(catalog, mains, spark.createDataFrame([(*k, e) for k, e in mapping.items()],
                                                                      "source string, table_name string, entity string"))
    # Catalog metadata: one row per table or per (table, field), never data rows.
    entity_of = {(r["source"], r["table_name"]): r["entity"] for r in classes.collect()}
    links = {(r["source"], r["table_name"]): r["patient_fk_column"] for r in H.detect_keys(catalog).collect()} | (patient_links or {})
    wanted = classes.where(~F.col("entity").isin("Patient", "ignored"))
    fields: dict[tuple[str, str], dict[str, str]] = {}
    for r in H.match_columns(catalog, wanted).collect():
        fields.setdefault((r["source"], r["table_name"]), {})[r["field"]] = r["column_name"]
    fields |= columns or {}
    out: dict[str, DataFrame] = {}
    for key, entity in sorted(entity_of.items()):
        if entity in ("Patient", "ignored"):
            continue
        # Encounters have an id of their own; of the other entities the number of the source row is kept.
        row_id = None if entity == "Encounter" else next((c for c in tables[key].columns if c.lower() == "id"), None)
        frame = H.conform_entity(tables[key], entity, fields.get(key, {}), *key, links.get(key), row_id)
        out[entity] = frame if entity not in out else out[entity].unionByName(frame, allowMissingColumns=True)
    return out


# Where each source keeps what its patients did: the table, the column that links a row to its patient, and the columns
# of the Encounter entity if they are not found by name.
ACTIVITY = {
    "pharmacy": ("pharmacy_purchases", "customer_id", {"encounter_id": "purchase_id", "admission_date": "purchase_date"}),
    "consultation": ("clinic_visits", "patient_id", None),
    "imaging": ("imaging_exams", "patient_code", {"encounter_id": "exam_id", "admission_date": "exam_date"}),
}


def linked_encounters(spark: SparkSession, read, root: str) -> DataFrame:
    """Write the Encounter entity of all sources to ``root``, and say of each row whether its patient is registered.

    The sources' tables have the same names in the lake, ``patients`` and ``visits``, so they are told apart by source."""
    registers = {s: read(C.LAYOUTS[s].table) for s in ACTIVITY}
    tables = {(s, "patients"): df for s, df in registers.items()} | {(s, "visits"): read(t) for s, (t, _, _) in ACTIVITY.items()}
    made = conform_tables(
        spark, tables, dict.fromkeys(ACTIVITY, "patients"), {(s, "visits"): "Encounter" for s in ACTIVITY},
        {(s, "visits"): link for s, (_, link, _) in ACTIVITY.items()}, {(s, "visits"): c for s, (_, _, c) in ACTIVITY.items() if c},
    )["Encounter"].withColumnRenamed("_source_system", "source_system").drop("_source_table")
    known = C.union_registers(registers).select(M.representative_uuid().alias("patient_uuid"), F.lit(True).alias("_known")).distinct()
    rows = TB.one_per_key(made, ["source_system", "encounter_id"]).join(known, "patient_uuid", "left")
    return TB.publish(rows.withColumn("patient_known", F.coalesce("_known", F.lit(False))).drop("_known"), root)


def people_of(registers: dict[str, DataFrame], decisions: DataFrame) -> DataFrame:
    """One row per patient of each register, as reports show it, with its master."""
    rows = []
    for system, register in registers.items():
        layout = C.LAYOUTS[system]
        people = M.person_rows(register, system, C.source_id(register, layout), C.full_name(layout), layout.birth_col, layout.sex_col)
        rows.append(people.withColumn("source_system", F.lit(system)))
    masters = decisions.select("source_system", F.col("source_patient_id").alias("record_id"), "master_patient_id")
    return reduce(DataFrame.unionByName, rows).join(masters, ["source_system", "record_id"], "left")


def silver_build(spark: SparkSession, read, lake_root: str, spec: I.MatchSpec = I.CIN_PROFILE,
                 decisions: DataFrame | None = None) -> DataFrame:
    """Conform raw tables to the four SILVER entities and write them (new versions); return the Patient rows
    with their master, match method, score and duplicate flag. GOLD is built from what is written here.

    ``decisions`` are those of ``resolve_identities`` over the same registers, if they are there already."""
    registers = {s: read(C.LAYOUTS[s].table) for s in C.LAYOUTS}
    if decisions is None:
        decisions = I.resolve_identities(C.canonicalize(registers).checkpoint(eager=True), spec).checkpoint(eager=True)
    rows = H.union_sources([C.project_register(df, C.LAYOUTS[s], C.LAYOUTS[s].table) for s, df in registers.items()])
    patients = M.attach_master(rows, decisions).withColumn("patient_uuid", M.representative_uuid())
    flagged = (
        H.flag_duplicates(patients.withColumnRenamed("is_duplicate", "_master_dup"))
        .withColumnRenamed("is_duplicate", "same_name_date_gender")
        .withColumnRenamed("_master_dup", "is_duplicate")
        .drop("group_size")
    )
    silver = f"{lake_root}/silver"
    TB.publish(flagged, f"{silver}/patient")
    TB.publish(decisions, f"{silver}/decisions")
    TB.publish(people_of(registers, decisions), f"{silver}/person")
    for entity, frame in conform_children(spark, read).items():
        TB.publish(frame, f"{silver}/{entity.lower()}")
    return TB.read_current(spark, f"{silver}/patient").select(
        "patient_uuid", "source_system", "source_patient_id", "full_name", "birth_date", "gender", "cin", "birth_city",
        "address", "source_file", "master_patient_id", "match_method", "match_score", "is_duplicate",
    )


# SILVER tables that GOLD events are made from, and what a missing one looks like.
_EVENT_ENTITIES = {
    "encounter": "patient_uuid string, encounter_id string, admission_date date, discharge_date date, visit_type string",
    "condition": f"patient_uuid string, diagnosis_code string, category string, diagnosis string, {M.ROW_ID} long",
    "observation": f"patient_uuid string, mortality int, parity int, gravida int, live_births int, {M.ROW_ID} long",
}
_BUILT_FROM = "entity string, paths array<string>, as_of string"


def _silver_paths(spark: SparkSession, lake_root: str) -> dict[str, list[str]]:
    """The folders of the present version of each SILVER table behind GOLD events."""
    return {e: TB.current_paths(spark, f"{lake_root}/silver/{e}") for e in ["person", *_EVENT_ENTITIES]}


def _silver(spark: SparkSession, lake_root: str, paths: dict[str, list[str]]) -> dict[str, DataFrame]:
    if not paths["person"]:
        raise ValueError("the Patient entity is missing; GOLD cannot be built")
    return {e: TB.read_version(spark, f"{lake_root}/silver/{e}", p, _EVENT_ENTITIES.get(e)) for e, p in paths.items()}


def _note_origin(spark: SparkSession, lake_root: str, paths: dict[str, list[str]], as_of: str) -> None:
    rows = spark.createDataFrame([(e, p, str(as_of)) for e, p in paths.items()], _BUILT_FROM)
    TB.publish(rows, f"{lake_root}/gold/built_from")


def gold_build(spark: SparkSession, lake_root: str, consent_events: DataFrame, as_of: str = GOLD_AS_OF) -> DataFrame:
    """Build GOLD events and GOLD consent from the stored SILVER tables (new versions) and return the events.

    Without people in SILVER this fails; other missing tables count as empty."""
    paths = _silver_paths(spark, lake_root)
    tables = _silver(spark, lake_root, paths)
    events = M.events_from_entities(*tables.values(), as_of)
    out = M.publish_gold_events(events, f"{lake_root}/gold/events")
    people = tables["person"].select("source_system", F.col("record_id").alias("source_patient_id"), F.col("name").alias("full_name"))
    decisions = TB.read_current(spark, f"{lake_root}/silver/decisions")
    TB.publish(M.gold_consent(decisions, people, consent_events), f"{lake_root}/gold/consent")
    _note_origin(spark, lake_root, paths, as_of)
    return out.select(*events.columns)


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that one of two versions of a table has more often than the other."""
    signed = old.withColumn("_sign", F.lit(-1)).unionByName(new.withColumn("_sign", F.lit(1)), allowMissingColumns=True)
    return signed.groupBy(*new.columns).agg(F.sum("_sign").alias("_sign")).where("_sign <> 0").drop("_sign")


def gold_refresh(spark: SparkSession, lake_root: str, as_of: str = GOLD_AS_OF) -> DataFrame:
    """Bring GOLD events up to the stored SILVER tables and return them with the ``version`` that wrote each row.

    The SILVER tables are compared with those that GOLD was built from. Only the months of encounters that changed, or
    whose patient, diagnoses or observations did, are built and written again; without a change nothing is."""
    root = f"{lake_root}/gold/events"
    noted = {r["entity"]: r for r in TB.read_current(spark, f"{lake_root}/gold/built_from").collect()}
    if any(r["as_of"] != str(as_of) for r in noted.values()):
        raise ValueError("ages are stated as of another day; build GOLD anew")
    paths = _silver_paths(spark, lake_root)
    former = {e: list(noted[e]["paths"]) for e in paths}
    if former == paths:
        return TB.read_parts(spark, root)
    old, new = _silver(spark, lake_root, former), _silver(spark, lake_root, paths)
    seen = old["encounter"].select("patient_uuid", "admission_date").unionByName(new["encounter"].select("patient_uuid", "admission_date"))
    touched = [changed_rows(old["encounter"], new["encounter"]).select("admission_date")]
    for entity in ("person", "condition", "observation"):
        if former[entity] != paths[entity]:
            patients = changed_rows(old[entity], new[entity]).select("patient_uuid").distinct()
            touched.append(seen.join(patients, "patient_uuid", "left_semi").select("admission_date"))
    # Months, not rows, reach the driver.
    months = [r[0] for r in reduce(DataFrame.unionByName, touched).select(M.admission_month()).distinct().collect()]
    if months:
        month = M.admission_month()
        inside = month.isin([m for m in months if m is not None]) | (month.isNull() if None in months else F.lit(False))
        new["encounter"] = new["encounter"].where(inside)
        M.publish_gold_events(M.events_from_entities(*new.values(), as_of), root, months)
    _note_origin(spark, lake_root, paths, as_of)
    return TB.read_parts(spark, root)


def mpi_load(spark: SparkSession, tables_dir: str, store_root: str, spec: I.MatchSpec = I.CIN_PROFILE) -> DataFrame:
    """Registers -> raw envelopes, resolved masters, identity links and re-keyed business records in the
    central store (keyed writes, so reruns and restarts converge); the integrity check must pass."""
    registers = {}
    envelopes = []
    for system, layout in C.LAYOUTS.items():
        text = S.register_scan(spark, table_path(tables_dir, layout.table), system, fmt="parquet").drop("source_system", "source_file")
        registers[system] = text
        envelopes.append(ING.raw_envelope(text, system, layout.id_col, layout.table))
    TB.insert_if_absent(f"{store_root}/raw_patient_records", envelopes[0].unionByName(envelopes[1]).unionByName(envelopes[2]),
                        ["source_system", "source_patient_id"])
    records = C.canonicalize(registers).checkpoint(eager=True)
    decisions = I.resolve_identities(records, spec).checkpoint(eager=True)
    masters = TB.upsert(f"{store_root}/master_patients", I.golden_records(decisions, records), ["master_patient_id"])
    links = TB.upsert(f"{store_root}/patient_identity_links", I.identity_map(decisions), ["source_system", "source_patient_id"])
    frames = {"purchase": read_table(spark, tables_dir, "pharmacy_purchases"), "consultation": read_table(spark, tables_dir, "clinic_visits"),
              "exam": read_table(spark, tables_dir, "imaging_exams")}
    business, rejects = M.link_records(frames, decisions)
    stored = TB.insert_if_absent(f"{store_root}/business_records", business, ["domain", "source_record_id"])
    TB.publish(rejects, f"{store_root}/business_rejects")
    checks = M.integrity_checks(records, decisions, masters, links, stored)
    M.assert_integrity(checks)
    return links


STEPS = ["raw_zone_extract", "silver_build", "gold_build"]


_STATE_SCHEMA = "run_id string, step string, finished_at timestamp"


def _log_step(spark: SparkSession, lake_root: str, run_id: str, step: str | None) -> None:
    """Add a finished step (None: the start) of a run to the lake's state table."""
    row = spark.createDataFrame([(run_id, step, dt.datetime.now())], _STATE_SCHEMA)
    TB.publish(TB.read_current(spark, f"{lake_root}/state", _STATE_SCHEMA).unionByName(row), f"{lake_root}/state")


def _latest_run(spark: SparkSession, lake_root: str) -> tuple[str | None, set[str]]:
    """Id and finished steps of the run that started last."""
    state = TB.read_current(spark, f"{lake_root}/state", _STATE_SCHEMA)
    start = state.where(F.col("step").isNull()).agg(F.max_by("run_id", "finished_at").alias("run_id")).first()
    steps = state.where(F.col("step").isNotNull() & (F.col("run_id") == F.lit(start["run_id"])))
    return start["run_id"], {r["step"] for r in steps.select("step").collect()}


def zone_status(spark: SparkSession, lake_root: str) -> DataFrame:
    """Per lake step (zone): whether the latest run has finished it, and when any run last did (its last sync)."""
    _, done = _latest_run(spark, lake_root)
    steps = spark.createDataFrame([(i, s, "done" if s in done else "pending") for i, s in enumerate(STEPS)],
                                  "position int, step string, status string")
    synced = TB.read_current(spark, f"{lake_root}/state", _STATE_SCHEMA).groupBy("step").agg(F.max("finished_at").alias("last_sync"))
    return steps.join(synced, "step", "left").orderBy("position").select("step", "last_sync", "status")


def lake_run(spark: SparkSession, tables_dir: str, lake_root: str, resume: bool = True, stop_after: str | None = None,
             as_of: str = GOLD_AS_OF) -> DataFrame | None:
    """Extract, conform and publish. With ``resume`` the latest run goes on: its finished steps and landed
    tables are skipped. Without it, or in a new lake, a new run starts and every step runs again.
    ``stop_after`` ends the run after that step (None returned). If tables fail to extract, the run stops
    with an error that names them, and a resumed run tries only those again."""
    run_id, done = _latest_run(spark, lake_root)
    if run_id is None or not resume:
        run_id, done = uuid.uuid4().hex, set()
        _log_step(spark, lake_root, run_id, None)
    read = raw_reader(spark, lake_root)
    for step in STEPS:
        if step not in done:
            if step == "raw_zone_extract":
                report = raw_zone_extract(spark, tables_dir, lake_root, run_mode="full", run_id=run_id)
                failed = [f"{r['source']}.{r['table_name']}" for r in report.where(F.col("status") == "error").collect()]
                if failed:
                    raise RuntimeError(f"tables not extracted: {', '.join(failed)}; see {lake_root}/reports")
            elif step == "silver_build":
                silver_build(spark, read, lake_root)
            else:
                gold_build(spark, lake_root, read_table(spark, tables_dir, "consent_events"), as_of)
            _log_step(spark, lake_root, run_id, step)
        if step == stop_after:
            return None
    return TB.read_current(spark, f"{lake_root}/gold/events").drop(M.GOLD_PARTITION)
