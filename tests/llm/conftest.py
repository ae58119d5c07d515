import pytest
from pyspark.sql import types as T

DOCUMENT = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)


@pytest.fixture
def documents(spark):
    """Build a documents table from texts, or from (text, lang, source) rows."""

    def build(rows):
        rows = [row if isinstance(row, tuple) else (row, "en", "web") for row in rows]
        table = [(i, text, lang, source, len(text or "")) for i, (text, lang, source) in enumerate(rows)]
        return spark.createDataFrame(table, DOCUMENT)

    return build
