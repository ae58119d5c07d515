"""Canonical patient records: project each source register's own layout onto one cleaned identity schema.

A layout is plain configuration (which source column feeds which canonical field), so a new register only
needs a new ``RegisterLayout``. All cleaning is native column expressions from ``mpilake.functions.text``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mpilake.functions import text as T

# Processing order of the sources in identity resolution (earlier sources create masters first).
SOURCE_RANK = {"pharmacy": 0, "consultation": 1, "imaging": 2}


@dataclass(frozen=True)
class RegisterLayout:
    """Where each canonical field comes from in one source register."""

    source_system: str
    table: str
    id_col: str
    birth_col: str
    cin_col: str
    city_col: str
    sex_col: str
    phone_col: str
    full_name_col: str | None = None  # one column holding the whole name
    first_name_col: str | None = None  # or separate first / last name columns
    last_name_col: str | None = None
    address_col: str | None = None
    strip_dots: bool = False  # delete '.' from names before cleaning


LAYOUTS = {
    "pharmacy": RegisterLayout(
        "pharmacy", "pharmacy_patients", "client_id", "naissance", "cin", "ville_naissance", "sexe", "telephone",
        full_name_col="nom_complet", address_col="adresse",
    ),
    "consultation": RegisterLayout(
        "consultation", "clinic_patients", "patient_code", "date_naiss", "no_cin", "ville_nai", "genre", "phone_number",
        first_name_col="prenom", last_name_col="nom",
    ),
    "imaging": RegisterLayout(
        "imaging", "imaging_patients", "id_personne", "dob", "cin_number", "birth_place", "sex", "tel",
        full_name_col="patient_name", strip_dots=True,
    ),
}

CANONICAL_COLUMNS = [
    "source_system", "source_patient_id", "first_name", "last_name", "full_name", "birth_date", "cin",
    "birth_city", "address", "gender", "phone",
]


def source_id(df: DataFrame, layout: RegisterLayout):
    """The register's id as trimmed text (integers in decimal)."""
    return F.trim(F.col(layout.id_col).cast("string"))


def full_name(layout: RegisterLayout):
    """The cleaned whole name of a register row."""
    if layout.full_name_col is None:
        return T.clean_text(F.concat_ws(" ", F.col(layout.first_name_col), F.col(layout.last_name_col)))
    raw = F.col(layout.full_name_col)
    return T.clean_text(F.regexp_replace(raw, r"\.", "") if layout.strip_dots else raw)


def project_register(df: DataFrame, layout: RegisterLayout, source_file: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """One canonical row per register row (repeats kept), with ``source_file`` lineage when given.

    Columns of the register named in ``keep`` come along unchanged."""
    name = full_name(layout)
    if layout.full_name_col is not None:
        first, last = T.split_name(name)
    else:
        first = T.clean_text(layout.first_name_col)
        last = T.clean_text(layout.last_name_col)
    address = T.clean_text(layout.address_col) if layout.address_col else F.lit("")
    cols = [
        F.lit(layout.source_system).alias("source_system"),
        source_id(df, layout).alias("source_patient_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        name.alias("full_name"),
        T.parse_mixed_dates(layout.birth_col).alias("birth_date"),
        T.clean_national_id(layout.cin_col).alias("cin"),
        T.clean_text(layout.city_col).alias("birth_city"),
        address.alias("address"),
        T.gender_code(layout.sex_col).alias("gender"),
        T.clean_phone(layout.phone_col).alias("phone"),
    ]
    if source_file is not None:
        cols.append(F.lit(source_file).alias("source_file"))
    return df.select(*cols, *(keep or []))


def union_registers(registers: dict[str, DataFrame], with_lineage: bool = False) -> DataFrame:
    """Project every register and union them by column name (repeats kept)."""
    frames = []
    for system, df in registers.items():
        layout = LAYOUTS[system]
        frames.append(project_register(df, layout, layout.table if with_lineage else None))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def canonicalize(registers: dict[str, DataFrame]) -> DataFrame:
    """One canonical record per (source_system, source_patient_id).

    Exact repeats collapse; when one id carries different rows the smallest by (full_name, birth_date with
    NULL last, cin, birth_city, address, gender, phone) is kept, so the choice is deterministic. The grouping
    aggregates map-side, so a heavily repeated id costs no more than a few partial rows per task.
    """
    unknown = set(registers) - set(LAYOUTS)
    if unknown:
        raise ValueError(f"unknown source system(s): {sorted(unknown)}")
    rows = union_registers(registers)
    pick = F.min(
        F.struct(
            "full_name", F.col("birth_date").isNull().alias("no_birth"), "birth_date", "cin", "birth_city",
            "address", "gender", "phone", "first_name", "last_name",
        )
    ).alias("r")
    best = rows.groupBy("source_system", "source_patient_id").agg(pick)
    return best.select("source_system", "source_patient_id", *[F.col(f"r.{c}").alias(c) for c in CANONICAL_COLUMNS[2:]])


def quality_report(registers: dict[str, DataFrame]) -> DataFrame:
    """Per source and identity field: rows with a missing, an unusable and a usable value, and the most frequent value.

    A value is unusable if it is there but cleaning leaves nothing of it, such as an impossible date. Very frequent values
    show placeholder dates and copied card numbers. All fields are counted in one pass over (field, value).
    """
    fields = ["full_name", "birth_date", "cin", "birth_city", "gender", "phone"]
    entries = []
    for system, register in registers.items():
        layout = LAYOUTS[system]
        names = [layout.full_name_col] if layout.full_name_col else [layout.first_name_col, layout.last_name_col]
        sources = dict(zip(fields, [names, [layout.birth_col], [layout.cin_col], [layout.city_col], [layout.sex_col], [layout.phone_col]]))
        given = [(T.clean_text(F.concat_ws(" ", *[F.col(c).cast("string") for c in sources[f]])) != "").alias(f"given_{f}") for f in fields]
        # Both the raw and the cleaned value are needed of each row.
        cleaned = project_register(register.select("*", F.array(*given).alias("_given")), layout, keep=["_given"])
        pairs = [F.struct(F.lit(f).alias("field"), F.col("_given")[i].alias("given"), F.col(f).cast("string").alias("value")) for i, f in enumerate(fields)]
        entries.append(cleaned.select("source_system", F.explode(F.array(*pairs)).alias("e")).select("source_system", "e.*"))
    rows = entries[0]
    for more in entries[1:]:
        rows = rows.unionByName(more)
    usable = F.col("given") & (F.coalesce("value", F.lit("")) != "")
    values = rows.groupBy("source_system", "field", "given", F.when(usable, F.col("value")).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    report = values.groupBy("source_system", "field").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(~F.col("given"), F.col("n"))), F.lit(0)).alias("missing"),
        F.coalesce(F.sum(F.when(F.col("given") & ~known, F.col("n"))), F.lit(0)).alias("unusable"),
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("usable"),
        F.count("value").alias("distinct_values"),
        F.min(F.when(known, F.struct((-F.col("n")).alias("order"), "value"))).alias("top"),
    )
    return report.select(
        "source_system", "field", "rows", "missing", "unusable", "usable", (100.0 * F.col("usable") / F.col("rows")).alias("usable_pct"),
        "distinct_values", F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.order"), F.lit(0)).alias("top_rows"),
    )


def read_registers(spark, tables_dir: str) -> dict[str, DataFrame]:
    """The three source registers of a folder of tables, keyed by source system."""
    from mpilake.session import read_table

    return {system: read_table(spark, tables_dir, layout.table) for system, layout in LAYOUTS.items()}
