import random
import re

import numpy as np
import pytest
import xxhash

from mpilake.llm import fingerprints as P


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(marks, bits=2):
    """The least position that each fingerprint reaches, by comparing all."""
    group = list(range(len(marks)))
    for i, a in enumerate(marks):
        for j in range(i):
            if (a ^ marks[j]).bit_count() <= bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def made_marks(seed, count):
    """Random fingerprints, chains of neighbours and dense groups."""
    rng = random.Random(seed)
    marks = [rng.getrandbits(64) for _ in range(count // 3)]
    while len(marks) < count:
        mark = rng.choice(marks[-40:])
        for _ in range(rng.randint(1, 3)):
            mark ^= 1 << rng.randrange(64)
        marks.append(mark)
    return list(dict.fromkeys(marks))


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_tree_misses_no_link(spark, monkeypatch, bits):
    monkeypatch.setattr(P, "SHARD", 60)
    monkeypatch.setattr(P, "LEAF", 10)
    marks = made_marks(bits, 700)
    table = spark.createDataFrame([(int(np.uint64(m).astype(np.int64)),) for m in marks], "fingerprint long")
    links = {frozenset((r["a"] % 2**64, r["b"] % 2**64)) for r in P.link_fingerprints(table, len(marks), bits).collect()}
    want = plain_components(marks, bits)
    at = {mark: i for i, mark in enumerate(marks)}
    group = list(range(len(marks)))
    for a, b in links:
        low, high = sorted((group[at[a]], group[at[b]]))
        group = [low if g == high else g for g in group]
    assert group == want and len(set(want)) < len(marks) or bits == 0


def test_components_of_documents(spark, documents):
    rng = random.Random(1)  # made-up texts
    words = [f"Word{i}É" for i in range(300)]
    texts = [None, "", " \t", "one", "One ", "two words", "A\vb\x1fc d e f"]
    for _ in range(25):
        text = rng.choices(words, k=rng.randint(3, 400))
        for _ in range(4):
            texts.append(" ".join(text))
            text = text.copy()
            text[rng.randrange(len(text))] = rng.choice(words)
    got = {r["doc_id"]: r for r in P.fingerprint_components(documents(texts)).collect()}
    marks = [plain_fingerprint(t) for t in texts]
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{m:016x}" for m in marks]
    assert [got[i]["component_id"] for i in range(len(texts))] == plain_components(marks)


def test_repeated_and_missing_ids(spark):
    rows = [(5, "same text here now"), (5, "same text here now"), (None, "same text here now"), (None, "quite another thing said"), (3, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"] or -1, r["component_id"] or -1) for r in P.fingerprint_components(table).collect())
    assert got == [(-1, -1), (-1, 5), (3, 3), (5, 5), (5, 5)]
    assert P.fingerprint_components(table.where("false")).collect() == []
