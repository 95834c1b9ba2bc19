"""Filter audit, hard negatives and web archives on small made-up rows, against brute force and round trips."""

import hashlib
import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from refundlens.llm import hard_negatives
from refundlens.llm.archives import read_archives, stored_payloads, write_archives
from refundlens.llm.filter_audit import filter_audit


def failed_filters(text, repeated):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        f
        for f, fails in {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": repeated,
        }.items()
        if fails
    }


def test_filter_audit_equals_running_every_order(spark):
    pick = random.Random(5)
    pool = ["", None, "a b", "Ab # c", *(" ".join(f"w{pick.randrange(k)}" for _ in range(n)) for k in (60, 900) for n in (199, 200, 260))]
    pool += [f"{t} {extra}" for t in pool[4:] for extra in ("AAAA BBBB CCCC DDDD EEEE", "50%", "é 梦")]
    docs = [(i, pick.choice(pool), pick.choice(["x", "y", None])) for i in range(150)] + [(None, "a b", "x"), (None, "a b", "x2")]
    labels = [(i, pick.choice([0, 1, None]), pick.choice([0, 1])) for i in range(0, 150, 2)]
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, source string, fails string, n long")
    got = filter_audit(table.union(table), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()

    marks, seen, rows = {i: (q == 1, t == 1) for i, q, t in labels}, set(), []
    for i, text, part in sorted(docs, key=lambda d: (d[0] is None, d[0] or 0)):
        text = text or ""
        rows.append((part or "", failed_filters(text, i is not None and text in seen), *marks.get(i, (False, False))))
        seen.add(text)
    wanted = []
    for part in {r[0] for r in rows}:
        own, total, steps = [r for r in rows if r[0] == part], dict.fromkeys("ABCDE", 0), []
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                removed, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                total[f] += len(removed)
                failing, alone = sum(f in r[1] for r in own), sum(r[1] == {f} for r in own)
                steps.append((f, part, "".join(order), step, len(left), len(removed), failing - len(removed), alone, sum(r[2] for r in removed), sum(r[3] for r in removed)))
        wanted += [(*s[1:], total[s[0]]) for s in steps]
    assert sorted(map(tuple, got)) == sorted(wanted)


def test_filter_audit_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


@pytest.mark.parametrize("numbers", [1 << 22, 40])  # one block of anchors, or several
def test_hard_negatives_equal_brute_force(spark, monkeypatch, numbers):
    monkeypatch.setattr(hard_negatives, "ANCHOR_NUMBERS", numbers)
    pick = random.Random(7)
    rows = [(i, [pick.choice([-0.5, 0.1, 0.25, 0.7]) for _ in range(12)], pick.randrange(3)) for i in range(400)]  # many ties
    odd = [(400, None, 1), (500, [0.5] * 12, None), (None, [0.5] * 12, 1), (600, [math.nan] * 12, 1), (601, [None] * 12, 1), (602, [math.inf] * 12, 2), (700, [], 1)]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, embedding array<double>, label int, id string")
    got = hard_negatives.hard_negatives(table.repartition(5))

    whole = {i: ([math.floor(256 * x) for x in v], c) for i, v, c in [*rows, odd[-1]]}
    wanted = []
    for a in (i for i in whole if i % 100 == 0):
        score = {i: sum(x * y for x, y in zip(v, whole[a][0])) for i, (v, _) in whole.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if whole[i][1] == whole[a][1]][:5]:
            near = [i for i in ranked if whole[i][1] != whole[a][1] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            wanted += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(near, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(wanted)


def test_hard_negatives_without_anchors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(empty).collect() == []
    assert hard_negatives.hard_negatives(spark.createDataFrame([(1, [1.0], 1)], empty.schema)).collect() == []


def test_archives_round_trip(spark, scratch):
    pick = random.Random(9)
    body = "".join(chr(pick.randrange(32, 1000)) for _ in range(120))
    html = [body, "short", body, "short", None, "", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n" * 9, body]
    html += ["".join(chr(pick.randrange(32, 0x2000)) for _ in range(pick.choice([99, 2000]))) for _ in range(40)] + ["梦" * 50_000]
    pages = [(i, None if i % 7 == 3 else f"http://made.up/{i}\r\nX: y", t) for i, t in enumerate(html)] + [(None, "u", body)]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    write_archives(table, f"{scratch}/a", "2025-01-01T00:00:00Z", frame_bytes=3000, bundle_bytes=4000)
    index = read_archives(spark, f"{scratch}/a").cache()

    payloads = [(t or "").encode() for t in html]
    shared = {2: "0", 7: "0"}
    wanted = {
        str(i): ("revisit" if i in shared else "response", shared.get(i), len(b), hashlib.sha256(b).hexdigest()) for i, b in enumerate(payloads)
    }
    wanted[""] = ("response", None, *wanted["0"][2:])
    found = index.collect()
    assert len(found) == len(pages) and len({r.bundle for r in found}) > 3
    assert {r.record_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in found} == wanted
    some = index.where(F.col("record_id").isin("0", "6", "20", "48", "2"))
    stored = {r.record_id: bytes(r.payload) for r in stored_payloads(spark, f"{scratch}/a", some).collect()}
    assert stored == {str(i): b"" if i in shared else payloads[i] for i in (0, 6, 20, 48, 2)}


def test_archives_of_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/a", "2025-01-01T00:00:00Z")
    assert read_archives(spark, f"{scratch}/a").collect() == []
