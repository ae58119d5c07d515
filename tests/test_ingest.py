import datetime as dt

import pytest

from mpilake.sources import ingest as ING

WHEN = dt.datetime(2025, 1, 1)


@pytest.mark.parametrize("mode, reasons", [
    (None, ["config:full", "pipeline:full", "pipeline:full", "pipeline:full"]),
    ("since", ["config:full", "pipeline:since", "pipeline:since", "pipeline:since"]),
    ("resume", ["config:full", "initial", "unchanged", "changed"]),
])
def test_first_reason_that_applies(spark, mode, reasons):
    tables = ["a", "b", "c", "d"]
    prints = spark.createDataFrame([("old" if t == "a" else "new", t, f"sig-{t}") for t in tables], "source string, table_name string, signature string")
    rows = [("old", "a", "b1", "sig-a", 1, 1, WHEN, ""), ("new", "c", "b1", "stale", 1, 1, WHEN, ""),
            ("new", "c", "b2", "sig-c", 1, 1, WHEN, ""), ("new", "d", "b1", "sig-d", 1, 1, WHEN, ""),
            ("new", "d", "b0", "stale", 1, 1, WHEN + dt.timedelta(1), "")]
    config = spark.createDataFrame([("old", "full"), ("new", "incremental")], "source string, mode string")
    got = ING.incremental_ingest(prints, spark.createDataFrame(rows, ING.LEDGER_SCHEMA), mode, config)
    assert [tuple(r) for r in got.orderBy("table_name").select("extract", "reason").collect()] == [(r != "unchanged", r) for r in reasons]


def test_signature_depends_on_contents_only(spark, tmp_path):
    contents = [b"one", b"two", b"two", b"three"]

    def signature(name, parts):
        (tmp_path / name).mkdir()
        for i, part in enumerate(parts):
            (tmp_path / name / f"{name}-{i}.bin").write_bytes(part)
        return ING.table_signature(spark, str(tmp_path / name))

    first = signature("first", contents)
    assert first[1] == sum(map(len, contents))
    assert signature("second", contents[::-1]) == first
    assert signature("third", [b"one", b"two", b"three", b"three"])[0] != first[0]
    assert signature("fourth", contents[:2] + contents[3:])[0] != first[0]
    assert ING.table_signature(spark, str(tmp_path / "absent")) == (None, None)
