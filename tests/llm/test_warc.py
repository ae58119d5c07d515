import hashlib

import pytest

from mpilake.llm.warc import archive_folder, compress, decompress, read_archives, write_archives


@pytest.fixture
def pages(spark):
    page = "<html><body>" + "words on a page, " * 20
    html = [page + str(i % 40) for i in range(400)] + [None, "", "short", "short", "é" * 60, "é" * 60, "x" * 3_000_000]
    rows = [(1000 - i, f"http://example.com/ {i}\r\nX-Bad: 1", text) for i, text in enumerate(html)] + [(5000, None, None)]
    return spark.createDataFrame(rows, "page_id long, uri string, payload string")


def test_round_trip(pages):
    folder = archive_folder(pages)
    files = write_archives(pages.repartition(3), folder)
    read = {r.page_id: r for r in read_archives(files, folder).collect()}
    payloads = {r.page_id: (r.payload or "").encode() for r in pages.collect()}
    assert read.keys() == payloads.keys()
    stored = {}
    for page_id in sorted(payloads):
        payload, record = payloads[page_id], read[page_id]
        first = stored.setdefault(payload, page_id) if len(payload) >= 100 else page_id
        assert record.payload_digest == hashlib.sha256(payload).hexdigest() and record.payload_bytes == len(payload)
        if first == page_id:
            assert (record.record_type, record.refers_to, bytes(record.body)) == ("response", None, payload)
        else:
            assert (record.record_type, record.refers_to, bytes(record.body)) == ("revisit", first, b"")


def test_dictionary_shrinks_similar_records(tmp_path):
    records = [b"HTTP header that all records share, with a number: %d\r\n" % i * 5 for i in range(3000)]
    path = tmp_path / "a.warc.zst"
    path.write_bytes(b"".join(compress(iter(records))))
    with path.open("rb") as file:
        assert list(decompress(file)) == records
    assert path.read_bytes()[:4] == b"\x5d\x2a\x4d\x18"


def test_empty_table(pages):
    folder = archive_folder(pages)
    assert read_archives(write_archives(pages.limit(0), folder), folder).count() == 0


def test_pages_without_an_id_or_with_a_repeated_one(spark):
    long = "made up for this test " * 10
    rows = [(None, "a", long), (7, "b", long), (7, "c", "other" + long), (None, "d", "alone" + long), (None, "e", None), (9, "f", long)]
    pages = spark.createDataFrame(rows, "page_id long, uri string, payload string")
    folder = archive_folder(pages)
    read = {r.uri: (r.page_id, r.record_type, r.refers_to) for r in read_archives(write_archives(pages, folder), folder).collect()}
    stored = {"b": 7, "c": 7, "d": None, "e": None}
    assert read == {uri: (i, "response", None) for uri, i in stored.items()} | {"a": (None, "revisit", 7), "f": (9, "revisit", 7)}


def test_a_cut_off_archive_is_an_error(spark, pages, tmp_path):
    files = write_archives(pages.coalesce(1), f"file://{tmp_path}")
    path = next(tmp_path.glob("*.zst"))
    whole = path.read_bytes()
    path.write_bytes(whole[:-5])
    with path.open("rb") as file, pytest.raises(ValueError, match="ends inside a record"):
        list(decompress(file))
    path.write_bytes(whole)
    with pytest.raises(Exception, match="instead of"):
        read_archives(files.withColumn("records", files["records"] + 1), f"file://{tmp_path}").collect()
