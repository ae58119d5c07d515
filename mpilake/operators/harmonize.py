"""Schema harmonisation: classify source tables, detect keys, map columns to entity fields, conform tables to
the four lake entities, union sources, and the older lake helpers (FK enrichment, join-key discovery,
fragment merge, duplicate flags, dominant date formats).

Catalog work (tables, columns) runs on small metadata DataFrames; row work stays in native expressions.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mpilake.functions import text as T
from mpilake.functions.similarity import lcs_length
from mpilake.operators.marts import ROW_ID, surrogate_ids

# Target fields of the lake entities, in order, with their types.
ENTITY_FIELDS = {
    "Patient": [
        ("patient_uuid", "string"), ("source_patient_id", "string"), ("name", "string"), ("birth_date", "date"),
        ("gender", "string"), ("address", "string"), ("cin", "string"), ("birth_city", "string"), ("email", "string"),
    ],
    "Encounter": [
        ("patient_uuid", "string"), ("encounter_id", "string"), ("admission_date", "date"), ("discharge_date", "date"),
        ("create_date", "date"), ("visit_type", "string"),
    ],
    "Condition": [
        ("patient_uuid", "string"), ("diagnosis", "string"), ("diagnosis_code", "string"), ("category", "string"),
        ("code", "string"), ("info", "string"), ("name", "string"),
    ],
    "Observation": [
        ("patient_uuid", "string"), ("mortality", "int"), ("parity", "int"), ("gravida", "int"), ("live_births", "int"),
    ],
}

# What the pharmacy's, the clinic's and the imaging centre's tables call the fields of an entity.
FIELD_SYNONYMS = {
    "source_patient_id": ["client_id", "patient_code", "id_personne", "patient_id"],
    "name": ["nom_complet", "nom", "patient_name"],
    "birth_date": ["naissance", "date_naiss", "dob"],
    "cin": ["cin", "no_cin", "cin_number"],
    "birth_city": ["ville_naissance", "ville_nai", "birth_place"],
    "gender": ["sexe", "genre", "sex"],
    "encounter_id": ["id"],
}

# Fields that the lake makes itself; no source column feeds them.
GENERATED_FIELDS = {"patient_uuid"}

FUZZY_THRESHOLD = 60

# Primary-key column names, in priority order (compared case-insensitively).
PK_CANDIDATES = ["patient_id", "id", "id_patient", "source_patient_id", "client_id", "patient_code", "id_personne"]


def catalog_of(spark: SparkSession, tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Column catalog (source, table_name, position, column_name, data_type) of named DataFrames."""
    rows = []
    for (source, name), df in tables.items():
        for pos, field in enumerate(df.schema.fields):
            rows.append((source, name, pos, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "source string, table_name string, position int, column_name string, data_type string")


def classify_tables(tables: DataFrame, main_tables: DataFrame, mapping: DataFrame) -> DataFrame:
    """Entity per (source, table_name): explicit mapping, else 'Patient' for the source's main table, else
    'ignored'. ``main_tables`` has (source, main_table); ``mapping`` has (source, table_name,
    entity), since several sources may name a table alike."""
    t = tables.select("source", "table_name").distinct()
    out = t.join(mapping.select("source", "table_name", F.col("entity").alias("_mapped")), ["source", "table_name"], "left").join(
        main_tables, "source", "left"
    )
    entity = F.coalesce(
        F.col("_mapped"), F.when(F.col("table_name") == F.col("main_table"), F.lit("Patient")), F.lit("ignored")
    )
    return out.select("source", "table_name", entity.alias("entity"))


def detect_keys(catalog: DataFrame) -> DataFrame:
    """Primary key and patient foreign key column of each (source, table_name), by name rules."""
    name = F.lower(F.col("column_name"))
    pk_rank = None
    for i, cand in enumerate(PK_CANDIDATES):
        pk_rank = F.when(name == cand, F.lit(i)) if pk_rank is None else pk_rank.when(name == cand, F.lit(i))
    pk_rank = pk_rank.otherwise(F.lit(len(PK_CANDIDATES)))
    fk_rank = (
        F.when(name.isin("patient_id", "id_patient") | name.endswith("_patient_id"), F.lit(0))
        .when(name.contains("patient") & name.endswith("_id"), F.lit(1))
    )
    keyed = catalog.withColumn("_pk", pk_rank).withColumn("_fk", fk_rank)
    return keyed.groupBy("source", "table_name").agg(
        F.min(F.struct("_pk", "position", "column_name")).getField("column_name").alias("pk_column"),
        F.min(F.when(F.col("_fk").isNotNull(), F.struct("_fk", "position", "column_name"))).getField("column_name").alias("patient_fk_column"),
    )


def _token_sorted(c):
    tokens = F.split(F.trim(F.regexp_replace(F.lower(c), "[^a-z0-9]+", " ")), " ")
    return F.array_join(F.array_sort(tokens), " ")


def match_columns(catalog: DataFrame, entities: DataFrame, synonyms: dict[str, list[str]] = FIELD_SYNONYMS) -> DataFrame:
    """Source column per (source, table, entity field): synonyms in order, then the exact name, then the best
    token-sort similarity of at least 60. A column feeds one field only: of the fields that like it best, the first in
    field order. The others then choose among the columns still free, and so on.

    ``entities`` has (source, table_name, entity). Returns source, table_name, entity, field, field_position, column_name,
    rule and similarity.
    """
    spark = catalog.sparkSession
    fields = spark.createDataFrame(
        [(e, i, f, t) for e, fs in ENTITY_FIELDS.items() for i, (f, t) in enumerate(fs) if f not in GENERATED_FIELDS],
        "entity string, field_position int, field string, field_type string",
    )
    syn = spark.createDataFrame([(f, i, s) for f, ss in synonyms.items() for i, s in enumerate(ss)], "field string, syn_rank int, syn string")
    cols = catalog.join(entities, ["source", "table_name"]).join(fields, "entity")
    a, b = _token_sorted(F.col("column_name")), _token_sorted(F.col("field"))
    total = F.length(a) + F.length(b)
    sim = F.when(total == 0, F.lit(100)).otherwise(F.floor(200.0 * lcs_length(a, b) / total).cast("int"))
    cols = cols.join(syn, (cols["field"] == syn["field"]) & (F.lower(cols["column_name"]) == syn["syn"]), "left").drop(syn["field"]).drop("syn")
    cols = cols.withColumn("similarity", sim)
    rule = (
        F.when(F.col("syn_rank").isNotNull(), F.lit("synonym"))
        .when(F.lower("column_name") == F.col("field"), F.lit("exact"))
        .when(F.col("similarity") >= FUZZY_THRESHOLD, F.lit("fuzzy"))
    )
    prio = F.when(F.col("syn_rank").isNotNull(), F.col("syn_rank")).when(F.lower("column_name") == F.col("field"), F.lit(1000)).otherwise(F.lit(2000))
    ranked = cols.withColumn("rule", rule).where(F.col("rule").isNotNull()).withColumn("_p", prio)
    # A column that a synonym or its own name claims is out of reach for similar names.
    column = ["source", "table_name", "column_name"]
    named = ranked.where("rule <> 'fuzzy'")
    alike = ranked.where("rule = 'fuzzy'").join(named.select(*column), column, "left_anti")
    ranked = named.unionByName(alike)
    ranked = ranked.select(*column, "entity", "field", "field_position", "position", "rule", "similarity", "_p")
    out = "source string, table_name string, entity string, field string, field_position int, column_name string, rule string, similarity int"
    return ranked.groupBy("source", "table_name").applyInPandas(_claim_columns, out)


def _claim_columns(choices: pd.DataFrame) -> pd.DataFrame:
    """Deal the columns of one table to its fields, in rounds of first choices. There is a row for each possible choice."""
    choices = choices.assign(_s=-choices["similarity"]).sort_values(["field_position", "_p", "_s", "position"])
    taken = []
    while len(choices):
        first = choices.drop_duplicates("field_position").drop_duplicates("column_name")
        taken.append(first)
        choices = choices[~choices["field_position"].isin(first["field_position"]) & ~choices["column_name"].isin(first["column_name"])]
    fields = ["source", "table_name", "entity", "field", "field_position", "column_name", "rule", "similarity"]
    return pd.concat(taken)[fields]


# Ship this module's code by value, so Python workers need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def conform_entity(
    df: DataFrame, entity: str, mapping: dict[str, object], source: str, table: str, patient_id_col: str | None,
    row_id_col: str | None = None,
) -> DataFrame:
    """Rename, cast and complete a source table to an entity schema, tagging lineage.

    ``mapping`` maps target field -> source column name or Column. Date fields are parsed with the mixed-date
    parser and other types with ``try_cast``, so bad values become NULL instead of failing the job. Fields
    without a mapping become typed NULLs. ``patient_uuid`` is the hashed source-qualified patient id. With
    ``row_id_col`` the number of the source row is kept too, as lineage.
    """
    cols = []
    for field, ftype in ENTITY_FIELDS[entity]:
        if field == "patient_uuid" and patient_id_col is not None:
            cols.append(surrogate_ids(patient_id_col, source)[1].alias(field))
            continue
        if field == "source_patient_id" and patient_id_col is not None:
            cols.append(surrogate_ids(patient_id_col, source)[0].alias(field))
            continue
        src = mapping.get(field)
        if src is None:
            cols.append(F.lit(None).cast(ftype).alias(field))
            continue
        c = F.col(src) if isinstance(src, str) else src
        if ftype == "date":
            c = T.parse_mixed_dates(c.cast("string"))
        else:
            c = c.try_cast(ftype)
        cols.append(c.alias(field))
    row_id = [F.col(row_id_col).try_cast("long").alias(ROW_ID)] if row_id_col else []
    return df.select(*cols, F.lit(table).alias("_source_table"), F.lit(source).alias("_source_system"), *row_id)


def union_sources(frames: list[DataFrame]) -> DataFrame:
    """Union by column name (missing columns NULL) and drop rows equal in every column, lineage included."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.distinct()


def flag_duplicates(rows: DataFrame, keys=("full_name", "birth_date", "gender")) -> DataFrame:
    """group_size and is_duplicate (group larger than one) per row, grouping on ``keys`` with NULLs equal.

    The group sizes come from an aggregation joined back on the keys, which combines map-side before the
    shuffle instead of buffering whole groups in a window.
    """
    keys = list(keys)
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("group_size"))
    joined = rows.join(sizes, [rows[k].eqNullSafe(sizes[k]) for k in keys]).select(rows["*"], sizes["group_size"])
    return joined.withColumn("is_duplicate", F.col("group_size") > 1)


def fk_enrich(df: DataFrame, fk_col: str, target: DataFrame | None, field: str, target_key: str = "id") -> DataFrame:
    """Add ``field`` fetched from ``target`` through ``df.fk_col`` -> ``target.target_key``.

    One row per input row and per distinct value found (NULL counts as one value); unmatched rows keep one
    row with NULL. A missing target table or column leaves the input unchanged with a NULL column.
    """
    if target is None or field not in target.columns or target_key not in target.columns:
        return df.withColumn(field, F.lit(None).cast("string"))
    lookup = target.select(F.col(target_key).alias("_fk"), F.col(field).alias("_v")).distinct()
    joined = df.join(lookup, df[fk_col] == lookup["_fk"], "left")
    return joined.select(*[df[c] for c in df.columns], F.col("_v").alias(field))


def common_values(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, common_values): how many distinct values of each column both tables have.

    All columns are counted in one pass over (column, value) with a mark for the side it was seen on, combined before it
    is shuffled. Columns without a common value are left out."""

    def seen(df: DataFrame, side: int) -> DataFrame:
        entries = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
        return df.select(entries.alias("e")).select("e.column_name", "e.value", F.lit(side).alias("side")).where("value IS NOT NULL")

    both = seen(left, 1).unionByName(seen(right, 2)).groupBy("column_name", "value").agg(F.bit_or("side").alias("sides"))
    return both.where("sides = 3").groupBy("column_name").agg(F.count(F.lit(1)).alias("common_values"))


def discover_join_key(left: DataFrame, right: DataFrame) -> tuple[str | None, int, str]:
    """(key column, common distinct values, 'left_join' or 'union') for two tables.

    Candidates are shared column names that are 'id' or end in '_id'; the one with the most common values is the key,
    the first by name if several have as many. Only the counts reach the driver.
    """
    shared = sorted(c for c in left.columns if c in right.columns and (c == "id" or c.endswith("_id")))
    if not shared:
        return None, 0, "union"
    counts = {r["column_name"]: r["common_values"] for r in common_values(left, right, shared).collect()}
    best = max(shared, key=lambda c: counts.get(c, 0))
    found = counts.get(best, 0)
    return best, found, "left_join" if found >= 2 else "union"


def join_or_union(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine two tables of one entity as ``discover_join_key`` decides: a left join on the discovered key
    (right-side columns repeating left names dropped), or a union by name when no key links them."""
    key, _, action = discover_join_key(left, right)
    if action == "union":
        return left.unionByName(right, allowMissingColumns=True)
    extra = [c for c in right.columns if c not in left.columns]
    return left.join(right.select(F.col(key).alias("_rk"), *extra), left[key] == F.col("_rk"), "left").drop("_rk")


def merge_fragments(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer join of two fragments on ``key``; right-side columns repeating left names are dropped."""
    if key not in left.columns or key not in right.columns:
        return left.unionByName(right, allowMissingColumns=True)
    extra = [c for c in right.columns if c not in left.columns]
    r = right.select(F.col(key).alias("_rk"), *extra)
    joined = left.join(r, left[key] == r["_rk"], "full_outer")
    return joined.select(
        F.coalesce(left[key], F.col("_rk")).alias(key), *[left[c] for c in left.columns if c != key], *[F.col(c) for c in extra]
    )


# Formats voted on by dominant_date_format, in tie-break order, with the shape each must match exactly.
DOMINANT_DATE_FORMATS = [
    ("yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}$"),
    ("dd/MM/yyyy", r"^\d{2}/\d{2}/\d{4}$"),
    ("yyyy/MM/dd", r"^\d{4}/\d{2}/\d{2}$"),
    ("MM/dd/yyyy", r"^\d{2}/\d{2}/\d{4}$"),
]

BIRTH_DATE_HINTS = ["naissance", "date_naiss", "dob"]


def _parses(c, fmt: str, shape: str):
    s = F.trim(c)
    return s.rlike(shape) & F.try_to_date(s, fmt).isNotNull()


def dominant_date_format(df: DataFrame, column: str) -> tuple[str | None, int, int]:
    """(chosen format, its votes, non-null values) voting over every value of the column in one pass."""
    aggs = [F.count_if(_parses(F.col(column), fmt, shape)).alias(f"v{i}") for i, (fmt, shape) in enumerate(DOMINANT_DATE_FORMATS)]
    row = df.agg(*aggs, F.count(F.col(column)).alias("n")).first()
    votes = [row[f"v{i}"] for i in range(len(DOMINANT_DATE_FORMATS))]
    best = max(range(len(votes)), key=lambda i: (votes[i], -i))
    if votes[best] == 0:
        return None, 0, row["n"]
    return DOMINANT_DATE_FORMATS[best][0], votes[best], row["n"]


def rewrite_dates(df: DataFrame, column: str, fmt: str | None) -> DataFrame:
    """Rewrite a text date column as yyyy-MM-dd: the chosen format first, other values by the mixed parser."""
    c = F.col(column)
    if fmt is None:
        parsed = T.parse_mixed_dates(c)
    else:
        shape = dict(DOMINANT_DATE_FORMATS)[fmt]
        parsed = F.coalesce(F.when(F.trim(c).rlike(shape), F.try_to_date(F.trim(c), fmt)), T.parse_mixed_dates(c))
    return df.withColumn(column, F.date_format(parsed, "yyyy-MM-dd"))
