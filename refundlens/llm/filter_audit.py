"""How the filters of a cleaning chain interact, in every order in which they could run.

Each document fails a set of filters. Documents are counted by part of the
corpus and by that set, so that one small cell table answers every question
about the chain. For each part a walk in Gray-code order switches one filter
at a time on or off: a cell counts its active filters that it fails, and
leaves or rejoins the survivors when that counter leaves or returns to zero.
The survivors of all subsets are stored once, and every step of every order is
the difference of two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAPS = r"[\x20\x09-\x0D]+"
#: What is counted of the documents in a cell: all, those of good quality, the toxic ones.
COUNTS = ("documents", "good", "toxic")
STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions that depend on a text alone, by filter letter.

    A: fewer than 200 words; B: less than half of the words are distinct; C:
    more than 2% capital letters A-Z; D: markup characters. `text` is not null.
    """
    words = F.filter(F.split(text, WORD_GAPS), lambda w: w != "")
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    return {
        "A": n_words < 200,
        "B": 100 * n_distinct < 50 * n_words,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_cells(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """(part, fails, documents, good, toxic): documents by part and by the set of filters that they fail.

    Bit i of `fails` stands for the i-th filter; the last one, E, fails for a
    text that a document with a smaller key has too. Whole texts are read once
    and travel as digests. Equal texts of a part are combined before they are
    compared, so a text with very many copies costs each task one row.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    failed = text_failures(body)
    bits = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed.values())), F.lit(0))
    repeated = 1 << len(failed)
    rows = docs.select(
        F.col(key).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"), F.sha2(body, 256).alias("digest"), bits.alias("fails")
    )
    marks = labels.groupBy(F.col(key).alias("of")).agg(
        *[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(name) for name, c in (("good", "quality"), ("toxic", "toxic"))]
    )
    marked = rows.join(marks, rows["id"] == marks["of"], "left").select(
        *rows.columns, *[F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic")]
    )
    alike = ["digest", "part", "fails", "good", "toxic"]
    groups = marked.distinct().groupBy(*alike, F.col("id").isNull().alias("unnamed")).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    firsts = groups.groupBy("digest").agg(F.min("first").alias("lowest"))
    # A group whose first document is the lowest of all with its text has one document that passes E.
    passing = F.when(F.col("unnamed"), F.col("n")).when(F.col("first") == F.col("lowest"), 1).otherwise(0)
    split = F.array(
        F.struct(F.col("fails"), passing.alias("n")), F.struct((F.col("fails") + repeated).alias("fails"), (F.col("n") - passing).alias("n"))
    )
    return (
        groups.join(firsts, "digest")
        .select("part", "good", "toxic", F.explode(split).alias("cell"))
        .groupBy("part", F.col("cell.fails").alias("fails"))
        .agg(
            F.sum("cell.n").alias("documents"),
            F.sum(F.when(F.col("good"), F.col("cell.n")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic"), F.col("cell.n")).otherwise(0)).alias("toxic"),
        )
    )


def survivors(cells: dict[int, tuple[int, ...]], filters: int) -> list[tuple[int, ...]]:
    """For every subset of the filters, as a bit set, the summed counts of the cells that pass all of it."""
    running = [sum(c) for c in zip(*cells.values(), strict=True)]
    failing = dict.fromkeys(cells, 0)
    states = [tuple(running)] * (1 << filters)
    active = 0
    for step in range(1, 1 << filters):
        bit = step & -step  # the bit in which neighbouring Gray codes differ
        active ^= bit
        added = 1 if active & bit else -1
        for fails, counts in cells.items():
            if fails & bit:
                was = failing[fails]
                failing[fails] += added
                if not was or not failing[fails]:
                    running = [r - added * c for r, c in zip(running, counts, strict=True)]
        states[active] = tuple(running)
    return states


def order_steps(states: list[tuple[int, ...]], letters: str) -> Iterator[tuple]:
    """(filter_order, step, and the counts of STEPS after them) for every order of the filters."""
    n, everything = len(letters), len(states) - 1
    shapley = dict.fromkeys(letters, 0)
    for i, letter in enumerate(letters):
        others = [1 << j for j in range(n) if j != i]
        for size in range(n):
            orders = factorial(size) * factorial(n - 1 - size)
            for before in map(sum, combinations(others, size)):
                shapley[letter] += orders * (states[before][0] - states[before | 1 << i][0])
    for order in permutations(letters):
        before = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << letters.index(letter)
            old, new = states[before], states[before | bit]
            removed, good, toxic = (a - b for a, b in zip(old, new, strict=True))
            redundant = states[0][0] - states[bit][0] - removed
            unique = states[everything ^ bit][0] - states[everything][0]
            yield "".join(order), step, new[0], removed, redundant, unique, good, toxic, shapley[letter]
            before |= bit


def filter_audit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Effect of each filter A-E at each step of each order, per part of the corpus.

    Returns for every part, order and step the documents kept after it,
    removed by it, failing it but removed earlier (redundant), failing no
    other filter (unique_fails), the removed ones that `labels` marks as good
    (quality 1) or toxic, and shapley: what its filter removes, summed over
    all orders.

    A null text counts as empty and a null part as the empty string. A row
    without a key repeats no text and makes no text repeated. Rows equal in
    key, part and text count once. Of several labels of one document any 1
    counts; documents without labels are neither good nor toxic. Other columns
    are not read. No rows give no rows.
    """
    letters = "ABCDE"

    def walk(cells: pd.DataFrame) -> pd.DataFrame:
        counts = {int(c.fails): tuple(int(getattr(c, name)) for name in COUNTS) for c in cells.itertuples()}
        steps = order_steps(survivors(counts, len(letters)), letters)
        return pd.DataFrame([(cells["part"].iloc[0], *step) for step in steps], columns=[c.split()[0] for c in STEPS.split(", ")])

    return failure_cells(docs, labels, key, text, part).groupBy("part").applyInPandas(walk, STEPS)
