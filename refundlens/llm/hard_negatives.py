"""Hard negatives for contrastive training, by a vertical scan of vector columns.

A block of vectors is stored by dimension. Each anchor reads the dimensions in
descending order of its own magnitudes. The smallest and largest value of each
dimension in the block limit what the unread dimensions can still add, so
after every few dimensions the candidates whose limits miss the wanted window
of scores are dropped; the few left have exact scores at the end.

A first pass finds each anchor's nearest rows of its own label. Their scores
fix the windows in which a second pass looks for rows of other labels. The
anchors are the query set of both passes: they are sent in blocks of bounded
size, and every block meets all vectors, which stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundlens.llm.tables import written

#: Numbers in a block of anchors at most (32 MB), whatever the length of the vectors.
ANCHOR_NUMBERS = 1 << 22
#: Dimensions that are read before candidates are dropped again.
STRIDE = 8


def scaled(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, one row per dimension; missing ones are 0."""
    lengths = np.diff(vectors.offsets.to_numpy())
    parts = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    values = np.zeros((width, len(vectors)))
    values[np.arange(len(parts)) - np.repeat(np.cumsum(lengths) - lengths, lengths), np.repeat(np.arange(len(vectors)), lengths)] = parts
    return values


class Columns:
    """A block of vectors stored by dimension, with the range of each dimension."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.low, self.high = values.min(axis=1, initial=0), values.max(axis=1, initial=0)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, lowest: float, highest: float, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The given rows whose inner product with the anchor is in [lowest, highest], and these products.

        With `most`, rows that cannot be among that many best ones may be left out.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.low, anchor * self.high])[:, order], axis=0)
        least, greatest = np.append(np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], [[0.0], [0.0]], axis=1)
        scores = np.zeros(len(rows))
        for start in range(0, len(order), STRIDE):
            read = order[start : start + STRIDE]
            after = start + len(read)
            scores = scores + anchor[read] @ self.values[np.ix_(read, rows)]
            if most and len(rows) > most:
                lowest = max(lowest, np.partition(scores, -most)[-most] + least[after])
            candidates = (scores + greatest[after] >= lowest) & (scores + least[after] <= highest)
            rows, scores = rows[candidates], scores[candidates]
        return rows, scores


@dataclass
class Anchors:
    """A block of anchors: ids, labels, scaled vectors and, in the second pass, the scores of their positives."""

    ids: list[int]
    labels: list[int]
    values: np.ndarray
    positives: list[list[int]] | None = None


def _merged(found: list[tuple[int, int]], scores: np.ndarray, ids: np.ndarray, most: int) -> list[tuple[int, int]]:
    """The first (-score, id) pairs of those found before and now: best score first, then smallest id."""
    whole = np.clip(-scores, -(2.0**62), 2.0**62).astype(np.int64)
    return sorted([*found, *zip(whole.tolist(), ids.tolist(), strict=True)])[:most]


def _nearest(anchors: Anchors, i: int, block: Columns, ids: np.ndarray, labels: np.ndarray, kept: list, most: int) -> list:
    """The best other rows of the anchor's label, in one slot."""
    (found,) = kept or [[]]
    lowest = -found[-1][0] if len(found) == most else -np.inf
    rows = np.flatnonzero((labels == anchors.labels[i]) & (ids != anchors.ids[i]))
    rows, scores = block.scan(anchors.values[i], rows, lowest, np.inf, most)
    return [_merged(found, scores, ids[rows], most)]


def _in_windows(percent: int):
    """A search for the best rows of other labels in the window below each positive's score, one slot per positive."""

    def search(anchors: Anchors, i: int, block: Columns, ids: np.ndarray, labels: np.ndarray, kept: list, most: int) -> list:
        tops = anchors.positives[i]
        kept = kept or [[] for _ in tops]
        floors = [-found[-1][0] if len(found) == most else percent * top / 100 for top, found in zip(tops, kept, strict=True)]
        if not tops or max(tops) < 0:
            return kept
        rows, scores = block.scan(anchors.values[i], np.flatnonzero(labels != anchors.labels[i]), min(floors), max(tops))
        out = []
        for top, found in zip(tops, kept, strict=True):
            inside = (100 * scores >= percent * top) & (scores <= top)
            out.append(_merged(found, scores[inside], ids[rows[inside]], most))
        return out

    return search


def _search(vectors: DataFrame, anchors: Anchors, scale: int, most: int, search: Callable) -> DataFrame:
    """(anchor, slot, id, score, rank): the first `most` rows that `search` finds for each anchor and slot.

    Every task carries what an anchor has found from block to block, so later blocks are cut earlier.
    """
    sent = vectors.sparkSession.sparkContext.broadcast(anchors)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = sent.value
        kept = [[] for _ in queries.ids]
        for batch in batches:
            block = Columns(scaled(batch.column("vector"), queries.values.shape[1], scale))
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
            kept = [search(queries, i, block, ids, labels, found, most) for i, found in enumerate(kept)]
        hits = [(i, slot, id, -score) for i, slots in enumerate(kept) for slot, found in enumerate(slots) for score, id in found]
        columns = [pa.array(c, t) for c, t in zip(zip(*hits), (pa.int32(), pa.int32(), pa.int64(), pa.int64()))]
        if columns:
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "slot", "id", "score"])

    best_first = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    found = vectors.mapInArrow(scan, "anchor int, slot int, id long, score long")
    return written(found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most))


def hard_negatives(
    embeddings: DataFrame,
    every: int = 100,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Rows of other labels that are nearly as close to an anchor as its nearest rows of the same label.

    Anchors are the rows whose key is divisible by `every`; a row's score is
    its inner product with the anchor after each component x became
    floor(scale * x). Higher scores come first, ties by smaller key. For every
    anchor and each of its first `positives` other rows of the same label,
    returns the first `negatives` rows of other labels that score from
    `percent` % of the positive's score up to that score: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows take no part if the key, label or vector is null or a component is
    null or not finite. Components that a shorter vector lacks count as 0.
    Repeated rows count as often as they occur, and rows with the anchor's key
    are never its partners. Scores are exact below 2**53. Other columns are not
    read. No rows, or no anchors, give no rows.
    """
    spark = embeddings.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = written(
        embeddings.select(F.col(key).cast("long").alias("id"), F.col(label).cast("int").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
        .where("id is not null and label is not null and vector is not null")
        .where(F.forall("vector", finite))
    )
    width = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    results = []
    for block in batched(rows.where(F.col("id") % every == 0).toLocalIterator(), max(1, ANCHOR_NUMBERS // width)):
        anchors = Anchors([a.id for a in block], [a.label for a in block], scaled(pa.array([a.vector for a in block]), width, scale).T)
        near = _search(rows, anchors, scale, positives, _nearest)
        found = [[] for _ in block]
        for hit in near.orderBy("anchor", "rank").toLocalIterator():  # at most `positives` for each anchor of the block
            found[hit.anchor].append(hit)
        anchors.positives = [[hit.score for hit in hits] for hits in found]
        hits = _search(rows, anchors, scale, negatives, _in_windows(percent))
        pairs = near.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        names = spark.createDataFrame([(i, a.id) for i, a in enumerate(block)], "anchor int, anchor_id long")
        results.append(
            hits.join(pairs, ["anchor", "slot"])
            .join(names, "anchor")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        )
    nothing = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return reduce(DataFrame.union, results) if results else spark.createDataFrame([], nothing)
