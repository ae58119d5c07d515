import hashlib
import itertools
import random
import re

import pytest

from mpilake.llm import conversation_repair as R

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        words = re.sub(r"[\x20\x09-\x0D]", "", text)
        found.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows):
    """Try every way of editing: (cost, audit, repaired lines)."""
    best = None
    found = faults(rows)

    def go(i, lines, cost, audit, inserted):
        nonlocal best
        if best is not None and cost > best[0]:
            return
        if i == len(rows):
            if re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines)):
                best = min(best or (cost, audit, lines), (cost, audit, lines))
        if inserted < 4:
            for role in ("user", "assistant"):
                go(i, [*lines, role + ":"], cost + 5, audit + "I", inserted + 1)
        if i < len(rows):
            _, role, text = rows[i]
            go(i + 1, lines, cost + 2, audit + "D", inserted)
            if found[i] not in ("blank", "duplicate"):
                extra = 5 * (found[i] == "truncated")
                if role:
                    go(i + 1, [*lines, f"{role}:{text}"], cost + extra, audit + "K", inserted)
                for other in ("user", "assistant"):
                    go(i + 1, [*lines, f"{other}:{text}"], cost + 1 + extra, audit + "R", inserted)

    go(0, [], 0, "", 0)
    return best


def reports(spark, rows):
    table = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    return {r["conversation"]: r for r in R.summarize_repairs(R.repair_conversations(table)).collect()}


def test_cheapest_repairs_equal_those_found_by_trying_all(spark):
    rng = random.Random(5)  # made-up turns
    rows = [
        (c, turn if rng.random() < 0.9 else None, rng.choice(["system", "user", "user", "assistant", "tool", ""]), rng.choice(["a.", "b!", "c?", "d", " ", "e. "]))
        for c in range(150) for turn in sorted(rng.choices(range(8), k=rng.randint(1, 5)))
    ]
    got = reports(spark, rows)
    assert len(got) == 150
    for c in range(150):
        own = sorted(((t, r, x) for i, t, r, x in rows if i == c), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        cost, audit, lines = cheapest(own)
        report = got[c]
        assert (report["cost"], report["audit"]) == (cost, audit), own
        assert report["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [report[f] for f in ("blank", "duplicate", "truncated")] == [faults(own).count(f) for f in ("blank", "duplicate", "truncated")]
        turns = {t for t, _, _ in own if t is not None}
        assert report["gaps"] == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert report["illegal"] == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(own))


def test_long_conversation_is_decided_on_the_way(monkeypatch):
    rng = random.Random(8)  # made-up turns
    rows = [(i, rng.choice(["user", "assistant", "assistant" if i % 2 else "user"]), f"{i}" + rng.choice(["", ".", "."])) for i in range(3000)]

    def edits(held):
        monkeypatch.setattr(R, "HELD", held)
        repair, found, most = R.Repair(1), [], 0
        for row in rows:
            found += repair.read(*row)
            most = max(most, len(repair.held))
        return found + list(repair.end()), most

    (whole, everything), (parts, most) = edits(10_000), edits(64)
    assert whole == parts and everything == 3000 and most < 200
    roles = "".join(e.new_role[0] for e in whole if e.new_role)
    assert re.fullmatch("s?(ua)+", roles)


def test_audits_compare_as_words_even_if_all_hashes_are_equal(monkeypatch):
    rng = random.Random(3)
    monkeypatch.setattr(R, "_PRIME", 1)
    repair = R.Repair(1)
    words = {"".join(rng.choice("DK") for _ in range(9)) for _ in range(40)}
    nodes = {}
    for word in words:
        node = repair.root
        for letter in word:
            node = repair.child(node, letter)
        nodes[word] = node
    for a, b in itertools.permutations(words, 2):
        assert R.precedes(nodes[a], nodes[b]) == (a < b)


def test_rows_without_ids_nulls_and_empty_tables(spark):
    got = reports(spark, [(None, None, None, None), (None, 1, "user", "Hi."), (None, 2, "assistant", "Hello.")])
    assert got[None]["audit"] == "DKK" and got[None]["blank"] == 1
    assert reports(spark, []) == {}


@pytest.mark.parametrize("rows, audit", [([(1, "system", "s.")], "D"), ([(1, "system", "s."), (2, "user", "q.")], "RR"), ([(1, "user", "q."), (2, "user", "a.")], "KR")])
def test_small_repairs(spark, rows, audit):
    assert reports(spark, [(7, *row) for row in rows])[7]["audit"] == audit
