"""Complaint-text analytics against plain Python, and the abuse model's quality."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re
import unicodedata

import numpy as np
import pytest

from refundlens.operators import complaints
from tests.builders import order, orders_df

# Complaint texts made up for the test, with accents in two Unicode forms,
# emoji, repeated texts and near copies.
TEXTS = [
    ("C1", "Food was COLD and late 😡"),
    ("C2", "  food was cold   and late 😡 "),
    ("C3", "Café order never arrived, café closed"),
    ("C4", "Café order never arrived, café closed"),
    ("C5", "the rider left my order at the wrong gate number 12 again today"),
    ("C6", "the rider left my order at the wrong gate number 14 again today"),
    ("C7", "completely different words here"),
]


def _orders(spark):
    rows = [order(f"t{i}", c, refund=True, reason="Wrong Item", Complaint_Text=t) for i, (c, t) in enumerate(TEXTS)]
    rows.append(order("t99", "C7", refund=False, Complaint_Text="not a refund text"))
    return orders_df(spark, rows)


def _terms(text):
    return re.findall(r"[^\W_]+", unicodedata.normalize("NFC", text.lower()))


def test_term_counts_match_python(spark):
    got = {r["term"]: (r["orders"], r["occurrences"]) for r in complaints.complaint_term_counts(_orders(spark), 1000).collect()}
    orders, occ = collections.Counter(), collections.Counter()
    for _, t in TEXTS:
        terms = _terms(t)
        occ.update(terms)
        orders.update(set(terms))
    assert got == {t: (orders[t], occ[t]) for t in occ}
    assert got["café"] == (2, 4)


def test_reused_texts_match_python(spark):
    got = {r["text_hash"]: (r["customers"], r["orders"], r["chars"]) for r in complaints.reused_complaint_texts(_orders(spark)).collect()}
    norm = collections.defaultdict(set)
    for c, t in TEXTS:
        norm[" ".join(t.split()).lower()].add(c)
    expected = {hashlib.sha256(k.encode()).hexdigest(): (len(v), len(v), len(k)) for k, v in norm.items() if len(v) >= 2}
    assert got == expected


def test_near_duplicates_against_brute_force(spark):
    got = complaints.near_duplicate_complaints(_orders(spark), threshold=0.8).collect()
    words = {c: set(re.findall(r"[^\W_]+", " ".join(t.split()).lower())) for c, t in TEXTS}
    brute = set()
    for (a, wa), (b, wb) in itertools.combinations(words.items(), 2):
        if wa != wb and len(wa & wb) / len(wa | wb) >= 0.8:
            brute.add(frozenset((a, b)))
    found = {frozenset((r["Customer_ID"], r["matched_customer_id"])) for r in got}
    assert found == brute == {frozenset(("C5", "C6"))}
    assert all(r["similarity"] >= 0.8 for r in got)


def test_every_near_copy_is_reported(spark):
    # Made-up texts: chains in which each text differs from the one before in one word of twelve.
    pick, rows = random.Random(5), []
    for chain in range(12):
        words = [f"common{i}" for i in range(6)] + [f"c{chain}x{i}" for i in range(6)]
        for step in range(12):
            words[pick.randrange(12)] = f"c{chain}n{step}"
            rows += [(f"C{chain}_{step}_{copy}", " ".join(words)) for copy in range(1 + step % 2)]
    rows += [("Z1", "my soup was cold"), ("Z2", "cold was my soup")]
    table = orders_df(spark, [order(f"n{i}", c, refund=True, Complaint_Text=t) for i, (c, t) in enumerate(rows)])
    texts = {c: t for c, t in rows}
    near = lambda a, b: len(set(a.split()) & set(b.split())) / len(set(a.split()) | set(b.split()))
    expected = {c for c, t in rows if any(u != t and near(t, u) >= 0.8 for u in texts.values())}
    found = complaints.near_duplicate_complaints(table, threshold=0.8).collect()
    assert {r["Customer_ID"] for r in found} == expected
    for r in found:
        assert r["Customer_ID"] != r["matched_customer_id"]
        assert r["similarity"] == pytest.approx(near(texts[r["Customer_ID"]], texts[r["matched_customer_id"]])) and r["similarity"] >= 0.8


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
