"""A key for every row, for tables whose ids repeat or are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mpilake.session import stored


def free_name(docs: DataFrame, name: str) -> str:
    """The name, with underscores behind it where the table has a column of that name."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def has_clear_ids(docs: DataFrame, id_col: str) -> bool:
    """Whether every row has an id of its own."""
    return docs.groupBy(id_col).count().where(F.col(id_col).isNull() | (F.col("count") > 1)).isEmpty()


def with_row_key(docs: DataFrame, id_col: str = "doc_id") -> tuple[DataFrame, str]:
    """Add a column that differs for every row, is never null, and is in the order of the ids (missing ones first).

    Returns the table and the column's name. The key is the id itself where no id repeats or is missing. Otherwise
    rows are numbered and stored with their numbers, so that all later steps see the same ones.
    """
    key = free_name(docs, "__row")
    if has_clear_ids(docs, id_col):
        return docs.withColumn(key, F.col(id_col)), key
    # The second key spreads the rows of one frequent id over several tasks.
    place = free_name(docs, "__place")
    order = [F.col(id_col).asc_nulls_first(), F.col(place)]
    ordered = docs.withColumn(place, F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ordered.withColumn(key, F.monotonically_increasing_id()).drop(place), "rows"), key


def without_rows(rows: DataFrame, key: str, gone: DataFrame) -> DataFrame:
    """Drop the rows whose keys are listed in the one column of ``gone``, and then the key."""
    name = free_name(rows, "__gone")
    return rows.join(gone.toDF(name), F.col(key) == F.col(name), "left_anti").drop(key)
