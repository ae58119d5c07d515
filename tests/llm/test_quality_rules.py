import re
from collections import Counter

import numpy as np

from mpilake.llm.quality_rules import COUNTS, filter_quality, learn_rules, text_statistics

ODD = [
    None,
    "",
    " \n\t ",
    "a b c d e a b c d e f",
    "x x x x x x",
    "a b c d\na b c d",
    "é €5 #tag\n\n#tag\n#tag \n#tag",
    "one\r\ntwo\r\none\r\n",
    "a b c",
    "long words " * 30_000,
    "a b c d e",
]


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines, seen, repeated = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times, inside = Counter(runs), set()
    for i, run in enumerate(runs):
        if times[run] > 1:
            inside |= set(range(i, i + 5))
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)]


def test_statistics_equal_a_plain_count(documents):
    rows = text_statistics(documents(ODD).select("doc_id", "text")).collect()
    assert {r.doc_id: [r[c] for c in COUNTS[:5]] for r in rows} == {i: brute_force(t) for i, t in enumerate(ODD)}


def test_rules_are_found_and_general():
    draw = np.random.default_rng(1)
    values = {"symbols": draw.random(2000), "length": draw.random(2000)}
    low = (values["symbols"] > 0.8) | ((values["length"] < 0.2) & (values["symbols"] > 0.4))
    rules = learn_rules(values, low)
    found = np.zeros(2000, bool)
    for rule in rules:
        hit = np.ones(2000, bool)
        for t in rule.tests:
            hit &= (values[t.statistic] > t.value) == t.above
        found |= hit
    assert (found & low).sum() > 0.9 * low.sum() and (found & ~low).sum() < 0.02 * (~low).sum()


def test_verdicts_follow_the_labels(spark, documents):
    good = [f"word{i} and some other plain words follow here, number{i}, twice{i} or more often" for i in range(120)]
    junk = [text.replace(" ", "%%% ") for text in good]
    docs = documents(good + junk + ODD)
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(0, 240, 2)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in filter_quality(docs, labels).collect()}
    assert len(rows) == len(good + junk + ODD)
    assert all(rows[i].kept for i in range(120)) and not any(rows[i].kept for i in range(120, 240))
    assert rows[240].base_failed and not rows[240].kept
    unlabelled = filter_quality(docs, labels.limit(0))
    assert unlabelled.where("rule is not null").count() == 0 and filter_quality(docs.limit(0), labels).count() == 0
