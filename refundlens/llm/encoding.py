"""SentencePiece encoding by suffix-array matching, and decoding.

The distinct words of a batch of texts are joined to one index text. Its
suffixes are sorted, every piece of the vocabulary finds the range of suffixes
that begin with it by binary search, and the occurrences, sorted by position,
are the edges of a graph over the text. Relaxing the edges in order, for all
words at once, gives each word's encoding: the path of the best score for a
unigram model; for a model of merged pairs the only path on which no two
neighbours would have been merged otherwise.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refundlens.llm.tables import free_name
from refundlens.llm.vocabulary import USER_DEFINED, Vocabulary

#: Characters of texts, and of their distinct words, that are indexed at once; a longer word is a batch by itself.
BATCH_CHARS = 1 << 18
#: Texts taken from an Arrow batch at once.
BATCH_TEXTS = 1000
#: Words whose ids a worker keeps; beyond these it starts anew with the next batch.
KNOWN_WORDS = 150_000
#: Pairs of neighbouring pieces whose verdict a worker keeps, as a power of two; a new pair replaces the one in its place.
KNOWN_PAIRS = 20
#: State of a position: not reached, or reached without a piece that a next one could merge with.
UNREACHED, ALONE = -2, -1


class Merging:
    """Tells which neighbouring pieces a model of merged pairs leaves apart.

    For every piece it keeps the merges that build it from its characters, in
    order: their scores, and the first and the last part after each. Two
    neighbours stay apart if, while both are built, best merge first, no merge
    of the last part of one with the first part of the other ever comes first.
    """

    def __init__(self, vocabulary: Vocabulary):
        ids, scores = vocabulary.ids, vocabulary.scores
        parts = {p: i for i, p in enumerate(dict.fromkeys(chain(ids, chain.from_iterable(ids))))}
        shape = len(vocabulary.pieces), max(map(len, ids), default=1)
        self.steps = np.full(shape, -np.inf)
        self.firsts, self.lasts = np.zeros(shape, np.int32), np.zeros(shape, np.int32)
        self.whole = np.zeros(len(vocabulary.pieces), bool)
        across = {}
        for piece, number in ids.items():
            now, step = list(piece), 0
            while True:
                self.firsts[number, step], self.lasts[number, step] = parts[now[0]], parts[now[-1]]
                merges = [(-scores[ids[a + b]], i) for i, (a, b) in enumerate(zip(now, now[1:])) if a + b in ids]
                if not merges:
                    break
                cost, i = min(merges)
                now[i : i + 2] = [now[i] + now[i + 1]]
                self.steps[number, step] = -cost
                step += 1
            self.whole[number] = len(now) == 1
            for cut in range(1, len(piece)):
                if piece[:cut] in parts and piece[cut:] in parts:
                    across[parts[piece[:cut]] * len(parts) + parts[piece[cut:]]] = scores[number]
        self.parts = len(parts)
        self.across = np.array([*sorted(across), np.iinfo(np.int64).max])
        self.across_scores = np.array([*map(across.__getitem__, sorted(across)), -np.inf])

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the characters of each pair of pieces gives just these two (left -1: no left piece)."""
        apart = self.whole[right] & ((left < 0) | self.whole[left])
        open_pairs = np.flatnonzero(apart & (left >= 0))
        i = j = np.zeros(len(open_pairs), np.int64)
        while len(open_pairs):
            a, b = left[open_pairs], right[open_pairs]
            keys = self.lasts[a, i].astype(np.int64) * self.parts + self.firsts[b, j]
            at = np.searchsorted(self.across, keys)
            joined = np.where(self.across[at] == keys, self.across_scores[at], -np.inf)
            in_left, in_right = self.steps[a, i], self.steps[b, j]
            merged = (joined > in_left) & (joined >= in_right)  # of equal merges the leftmost comes first
            apart[open_pairs[merged]] = False
            more = ~merged & (np.maximum(in_left, in_right) > -np.inf)
            left_first = in_left >= in_right
            open_pairs, i, j = open_pairs[more], (i + left_first)[more], (j + ~left_first)[more]
        return apart


class Encoder:
    """Encodes texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        names = list(vocabulary.ids)
        self.piece_ids = np.array([vocabulary.ids[p] for p in names])
        self.lengths = np.array([len(p) for p in names])
        self.width = int(self.lengths.max(initial=1))
        self.first = self._rows(names, 0)
        self.last = self._rows(names, 0xFFFFFFFF)
        highest, lowest = score_range(vocabulary)
        bonus = np.array(vocabulary.kinds) == USER_DEFINED
        lengths = np.array([len(p) for p in vocabulary.pieces])
        self.gains = np.append(np.where(bonus, lengths * highest - 0.1, vocabulary.scores), lowest - 10)
        self.pairs, self.verdicts = np.full(1 << KNOWN_PAIRS, -1), np.zeros(1 << KNOWN_PAIRS, bool)
        self.merging = Merging(vocabulary) if vocabulary.merges else None
        self.forget()

    def forget(self) -> None:
        """Starts without known words: `begins` tells where the ids of each one begin in `ids`."""
        self.known, self.ids, self.begins = {}, np.zeros(0, np.int32), np.zeros(1, np.int64)

    def remember(self, words: list[str]) -> None:
        """Encodes new words and keeps their ids for later texts."""
        if words:
            ids, begins = self.learn(words)
            self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
            self.begins = np.append(self.begins, begins[1:] + len(self.ids))
            self.ids = np.append(self.ids, ids)

    def _rows(self, names: list[str], filler: int) -> np.ndarray:
        """Pieces as strings of equal width; characters count from 1, so that padding sorts first."""
        rows = np.full((len(names), self.width), filler, np.uint32)
        for row, name in zip(rows, names, strict=True):
            row[: len(name)] = _codes(name)
        return rows.view(f"U{self.width}").ravel()

    def edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every occurrence of a piece in the index text."""
        padded = np.concatenate([text, np.zeros(self.width - 1, np.uint32)])
        suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, self.width))
        suffixes = suffixes.view(f"U{self.width}").ravel()
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        low, high = np.searchsorted(suffixes, self.first, "left"), np.searchsorted(suffixes, self.last, "right")
        counts = high - low
        starts = order[np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        return starts, starts + np.repeat(self.lengths, counts), np.repeat(self.piece_ids, counts)

    def learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all words in a row, and where each word's ids begin."""
        text = _codes("\0".join(words) + "\0")
        sizes = np.array([len(w) for w in words])
        stops = np.cumsum(sizes + 1) - 1
        begins = stops - sizes
        text[stops] = 0
        starts, ends, pieces = self.edges(text)
        single = np.zeros(len(text), bool)
        single[stops] = True
        single[starts[ends == starts + 1]] = True
        outside = np.flatnonzero(~single)
        starts, ends = np.append(starts, outside), np.append(ends, outside + 1)
        pieces = np.append(pieces, np.full(len(outside), len(self.vocabulary.pieces)))
        level = ends - np.repeat(begins, sizes + 1)[ends - 1]
        order = np.argsort(level.astype(np.uint16) if level.max(initial=0) < 1 << 16 else level, kind="stable")
        starts, ends, pieces = starts[order], ends[order], pieces[order]
        bounds = np.flatnonzero(np.diff(level[order], prepend=0, append=-1))
        last, back, best = np.full(len(text), UNREACHED), np.zeros(len(text), np.int64), np.zeros(len(text))
        last[begins] = ALONE
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            start, end, piece = starts[low:high], ends[low:high], pieces[low:high]
            chosen = self._merged(last[start], piece) if self.vocabulary.merges else self._scored(best, start, end, piece)
            end, start, piece = end[chosen], start[chosen], piece[chosen]
            last[end], back[end] = piece, start
        path, at = np.zeros(len(text), bool), stops[sizes > 0]
        first = np.zeros(len(text), bool)
        first[begins] = True
        while len(at):
            path[at] = True
            at = back[at]
            at = at[~first[at]]
        found = np.flatnonzero(path)
        ids, counts = last[found], np.ones(len(found), np.int64)
        unknown = np.flatnonzero(ids == len(self.vocabulary.pieces))
        if len(unknown):
            spelled = [self.vocabulary.unknown_ids(chr(text[found[i] - 1] - 1)) for i in unknown]
            counts[unknown] = [len(x) for x in spelled]
            ids = np.repeat(ids, counts)
            ids[ids == len(self.vocabulary.pieces)] = list(chain.from_iterable(spelled))
        before = np.concatenate([[0], np.cumsum(counts)])
        return ids.astype(np.int32), before[np.append(np.searchsorted(found, begins, "right"), len(found))]

    def _merged(self, left: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Edges whose piece stays apart from the one before it; a character outside the vocabulary always does."""
        outside = len(self.vocabulary.pieces)
        left = np.where(left == outside, ALONE, left)
        usable = np.flatnonzero((left != UNREACHED) & (piece != outside))
        keys = (left[usable] + 1) * outside + piece[usable]
        places = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - KNOWN_PAIRS)).astype(np.int64)
        apart, new = self.verdicts[places], np.flatnonzero(self.pairs[places] != keys)
        if len(new):
            pairs, which = np.unique(keys[new], return_inverse=True)
            apart[new] = self.merging.stay_apart(pairs // outside - 1, pairs % outside)[which]
            self.pairs[places[new]], self.verdicts[places[new]] = keys[new], apart[new]
        alone = np.flatnonzero((piece == outside) & (left != UNREACHED))
        return np.concatenate([alone, usable[apart]])  # a piece to the same end comes later and replaces it

    def _scored(self, best: np.ndarray, start: np.ndarray, end: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """The edge of the best score to each end; of equal ones that with the longest piece."""
        scores = best[start] + self.gains[piece]
        order = np.lexsort((start, -scores, end))
        chosen = order[np.flatnonzero(np.diff(end[order], prepend=-1))]
        best[end[chosen]] = scores[chosen]
        return chosen

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The piece ids of each text; null counts as empty."""
        out, waiting, chars = [], [], 0
        for text in texts:
            waiting.append(self.vocabulary.parts(text or ""))
            chars += len(text or "")
            if chars > BATCH_CHARS:
                out += self._encode(waiting)
                waiting, chars = [], 0
        return out + self._encode(waiting) if waiting else out

    def _encode(self, texts: list[list[str]]) -> list[np.ndarray]:
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        waiting, chars = [], 0
        for word in dict.fromkeys(chain.from_iterable(texts)):
            if word not in self.known:
                waiting.append(word)
                chars += len(word)
                if chars > BATCH_CHARS:
                    self.remember(waiting)
                    waiting, chars = [], 0
        self.remember(waiting)
        ids, begins = self.ids, self.begins
        words = np.fromiter(map(self.known.__getitem__, chain.from_iterable(texts)), np.int64)
        counts = np.diff(begins)[words]
        stops = np.cumsum(counts)
        ids = ids[np.repeat(begins[words] - stops + counts, counts) + np.arange(counts.sum())]
        return np.split(ids, np.append(0, stops)[np.cumsum([len(t) for t in texts])[:-1]])


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) + np.uint32(1)


def score_range(vocabulary: Vocabulary) -> tuple[float, float]:
    """The highest and lowest score of the normal pieces."""
    normal = [s for s, k in zip(vocabulary.scores, vocabulary.kinds, strict=True) if k == 1]
    return max(normal, default=0.0), min(normal, default=0.0)


class SharedVocabulary:
    """A vocabulary sent once to every executor (a file's pieces: a few megabytes at most)."""

    def __init__(self, spark, vocabulary: Vocabulary):
        self._sent = spark.sparkContext.broadcast(vocabulary)
        self.id = id(vocabulary)

    @property
    def value(self) -> Vocabulary:
        return self._sent.value


def encode(text: Column, spark: SparkSession, vocabulary: Vocabulary) -> Column:
    """array<int>: the piece ids of a text; a null or empty text has none.

    The encoder's tables are built once and sent to every executor (some ten
    megabytes); each worker adds the words that it has seen to its own copy.
    """
    encoder = spark.sparkContext.broadcast(Encoder(vocabulary))

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        rows = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(texts), BATCH_TEXTS):
            found = encoder.value.encode(texts[start : start + BATCH_TEXTS].to_pylist())
            stops = np.cumsum([0, *map(len, found)], dtype=np.int32)
            rows.append(pa.ListArray.from_arrays(stops, np.concatenate(found)))
        return pa.concat_arrays(rows)

    return ids(text)


def decode(ids: Column, shared: SharedVocabulary) -> Column:
    """The text of piece ids; null gives an empty text."""

    @F.arrow_udf(T.StringType())
    def text(rows: pa.Array) -> pa.Array:
        vocabulary, pieces = shared.value, rows.flatten().to_numpy(zero_copy_only=False)
        stops = np.cumsum([0, *rows.value_lengths().fill_null(0).to_pylist()])
        return pa.array([vocabulary.decode(pieces[a:b].tolist()) for a, b in zip(stops[:-1], stops[1:], strict=True)], pa.string())

    return text(ids)


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", name: str = "token_ids") -> DataFrame:
    """docs with the array column `name` of each text's piece ids (`_name` if docs has it already).

    Every row is kept, repeated ones too; an empty table stays empty.
    """
    if name.lower() in {c.lower() for c in docs.columns}:
        name = free_name(docs, name)
    return docs.withColumn(name, encode(F.col(text), docs.sparkSession, vocabulary))
