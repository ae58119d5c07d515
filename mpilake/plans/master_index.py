"""The master-index state of one folder of source tables, materialised once per session.

Canonical records and resolution decisions feed most jobs (masters, consent checks, reports, evaluation), so
they are computed once and checkpointed to the shared checkpoint folder; every later job reads the
materialised result instead of re-running the resolution plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mpilake.operators import canonical as C
from mpilake.operators import governance as G
from mpilake.operators import identity as I
from mpilake.operators import marts as M
from mpilake.operators.tables import path_exists
from mpilake.session import checkpoint_root, read_table, table_path

_CACHE: dict = {}


class MasterIndex:
    """Records, decisions, masters, identity map, business records and consent state of one table folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, spec: I.MatchSpec = I.CIN_PROFILE):
        self.spark = spark
        self.tables_dir = tables_dir
        self.spec = spec
        checkpoint_root(spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def registers(self) -> dict[str, DataFrame]:
        return C.read_registers(self.spark, self.tables_dir)

    @cached_property
    def records(self) -> DataFrame:
        return C.canonicalize(self.registers).checkpoint(eager=True)

    @cached_property
    def decisions(self) -> DataFrame:
        return I.resolve_identities(self.records, self.spec).checkpoint(eager=True)

    @cached_property
    def golden(self) -> DataFrame:
        return I.golden_records(self.decisions, self.records)

    @cached_property
    def identity(self) -> DataFrame:
        return I.identity_map(self.decisions)

    def business_frames(self) -> dict[str, DataFrame]:
        return {
            "purchase": self.table("pharmacy_purchases"),
            "consultation": self.table("clinic_visits"),
            "exam": self.table("imaging_exams"),
        }

    @cached_property
    def linked(self) -> tuple[DataFrame, DataFrame]:
        business, rejects = M.link_records(self.business_frames(), self.decisions)
        return business.checkpoint(eager=True), rejects

    @property
    def business(self) -> DataFrame:
        return self.linked[0]

    @cached_property
    def consent_events(self) -> DataFrame:
        return self.table("consent_events")

    @cached_property
    def current_consent(self) -> DataFrame:
        return G.current_consent(self.consent_events)

    @cached_property
    def gold_events(self) -> DataFrame:
        return M.gold_events(
            self.table("clinic_patients"), self.table("clinic_visits"), self.table("clinic_diagnoses"),
            self.table("clinic_observations"), self.decisions, as_of=GOLD_AS_OF,
        ).checkpoint(eager=True)

    def activity_date(self):
        """Parsed activity date of a business record, from its JSON payload."""
        from mpilake.functions.text import parse_mixed_dates

        field = F.when(F.col("domain") == "purchase", F.get_json_object("payload", "$.purchase_date")).when(
            F.col("domain") == "consultation", F.get_json_object("payload", "$.admission_date")
        ).otherwise(F.get_json_object("payload", "$.exam_date"))
        return parse_mixed_dates(field)


# Reference date of ages in the published GOLD table.
GOLD_AS_OF = "2025-12-31"


INPUT_TABLES = ["pharmacy_patients", "pharmacy_purchases", "clinic_patients", "clinic_visits", "clinic_diagnoses",
                "clinic_observations", "imaging_patients", "imaging_exams", "consent_events"]


def _input_state(spark: SparkSession, tables_dir: str) -> tuple:
    """Number of input files and a digest of their names, sizes and times, from a listing that reads no content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(
        [p for p in (table_path(tables_dir, t) for t in INPUT_TABLES) if path_exists(spark, p)])
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return tuple(files.agg(F.count(F.lit(1)), digest).first())


def master_index(spark: SparkSession, tables_dir: str, spec: I.MatchSpec = I.CIN_PROFILE) -> MasterIndex:
    """The master index of ``tables_dir`` for this session and match spec, built anew once the tables change."""
    key = (id(spark), spark.sparkContext.applicationId, tables_dir.rstrip("/"), spec)
    state = _input_state(spark, tables_dir)
    if key not in _CACHE or _CACHE[key][0] != state:
        _CACHE[key] = (state, MasterIndex(spark, tables_dir, spec))
    return _CACHE[key][1]
