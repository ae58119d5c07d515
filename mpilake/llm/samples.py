"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, id_col: str, limit: int, seed: int = 11) -> DataFrame:
    """Keep about ``limit`` rows, chosen by a hash of their id; all rows if there are no more.

    The choice depends on ids only, so reruns and recomputed partitions agree.
    """
    share = min(1.0, limit / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 30)) < share * (1 << 30))


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled(docs: DataFrame, labels: DataFrame, label: str, id_col: str, limit: int, seed: int = 11) -> DataFrame:
    """Documents of a bounded sample of the rows with a label, with the label as column ``label``."""
    known = labels.where(F.col(label).isNotNull()).select(F.col(id_col).alias("__labelled"), F.col(label).alias("label"))
    known = bounded_sample(known.dropDuplicates(["__labelled"]), "__labelled", limit, seed)
    return docs.join(known, docs[id_col] == F.col("__labelled")).drop("__labelled")
