"""A deliberately simple, record-at-a-time model of identity resolution, used only to check the Spark operator.

It follows the stated rules literally: visit records in order, compare each with the masters created so far,
exact first, then the best blocked score, else a new master.
"""

from __future__ import annotations

import math
import re
import unicodedata


def fold(s: str) -> str:
    a = "".join(x for x in unicodedata.normalize("NFKD", s or "") if ord(x) < 128)
    return re.sub("[^a-z0-9]", "", a.lower())


def lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def name_thousandths(a: str, b: str, w: int) -> int:
    a, b = (a or "").lower(), (b or "").lower()
    total = len(a) + len(b)
    if total == 0:
        return w
    return math.floor((4 * w * lcs(a, b) + total) / (2 * total))


RANK = {"pharmacy": 0, "consultation": 1, "imaging": 2}


def resolve(records: list[dict], strong: str = "cin", weights=(500, 300, 100, 100), threshold: int = 800, prefix_len: int = 4):
    """records: dicts with source_system, source_patient_id, full_name, birth_date, <strong>, birth_city."""
    wn, wb, ws, wc = weights
    rows = sorted(records, key=lambda r: (RANK[r["source_system"]], r["source_patient_id"]))
    masters: list[dict] = []
    out = {}
    for r in rows:
        rf, rs, rb = fold(r["full_name"]), r.get(strong) or "", r["birth_date"]
        key_empty = rb is None and rs == "" and rf == ""
        decision = None
        if not key_empty:
            for m in masters:
                mf, ms, mb = fold(m["full_name"]), m.get(strong) or "", m["birth_date"]
                same_key = mb == rb and ms == rs and mf == rf
                strong_eq = rb is not None and mb == rb and rs != "" and ms == rs
                if same_key or strong_eq:
                    decision = (m["_mid"], "exact", 1.0)
                    break
        if decision is None:
            best = None
            rp = rf[:prefix_len]
            for m in masters:
                mf, ms, mb = fold(m["full_name"]), m.get(strong) or "", m["birth_date"]
                kinds = []
                if rp and mf[:prefix_len] == rp:
                    kinds.append(0)
                if rb is not None and mb == rb:
                    kinds.append(1)
                if rs and ms == rs:
                    kinds.append(2)
                if not kinds:
                    continue
                score = name_thousandths(r["full_name"], m["full_name"], wn)
                score += wb if (rb is not None and mb == rb) else 0
                score += ws if (rs and ms == rs) else 0
                rc, mc = r.get("birth_city") or "", m.get("birth_city") or ""
                score += wc if (rc and mc and fold(rc) == fold(mc)) else 0
                key = (-score, min(kinds), m["_order"])
                if best is None or key < best[0]:
                    best = (key, m, score)
            if best is not None and best[2] >= threshold:
                decision = (best[1]["_mid"], "probabilistic", best[2] / 1000.0)
        if decision is None:
            m = dict(r)
            m["_order"] = len(masters)
            m["_mid"] = "PAT-%04d" % (len(masters) + 1)
            masters.append(m)
            decision = (m["_mid"], "new_master", 1.0)
        out[(r["source_system"], r["source_patient_id"])] = decision
    return out
