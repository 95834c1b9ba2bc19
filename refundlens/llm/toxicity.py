"""Toxicity scores learned by weak supervision.

Many voters look at a text: one for each word or word beginning of a lexicon
drawn from the labelled texts, and some for patterns such as shouting. A
generative label model estimates how often each voter fires on toxic and on
clean texts and how strongly voters depend on each other, and turns their
votes, together with the reviewers' labels as one more voter, into a
probability per text. A linear classifier over hashed words and word
beginnings then learns these probabilities and scores every text by itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refundlens.llm.tables import written
from refundlens.llm.words import _blocks, hash_spans, mix, text_bytes, word_spans

#: Labelled texts that the models are fitted on, at most; those with the smallest hash of the key.
FIT_ROWS = 8000
#: Score from which a text counts as toxic.
TOXIC_SCORE = 0.7
#: Lexicon voters, and the labelled texts in which each must occur.
LEXICON_SIZE, LEAST_TEXTS = 300, 5
#: Probability that a reviewer's label is right.
LABEL_ACCURACY = 0.98
#: Share of the clean labelled texts on which a voter may fire.
CLEAN_VOTES = 0.002

FEATURE_BITS = 18
PATTERNS = 3
#: Leading bytes of a word that are features of their own; None is the whole word.
_PREFIXES = (None, 5, 6, 7)


def text_features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted feature ids of a whole text and their values; the first PATTERNS ids are the patterns' shares.

    A word feature's value grows with the logarithm of its count, against the text's length.
    """
    ids, upper, marks, letters, total = [], 0, 0, 0, 0
    for block in _blocks(data):
        starts, ends = word_spans(block)
        total += len(starts)
        upper += int(((block >= 65) & (block <= 90)).sum())
        letters += int((((block | 32) >= 97) & ((block | 32) <= 122)).sum())
        marks += int((block == 33).sum())
        for i, size in enumerate(_PREFIXES):
            to = ends if size is None else np.minimum(ends, starts + size)
            hashes = hash_spans(block, starts, to)
            ids.append(mix(hashes + np.uint64(i)) >> np.uint64(64 - FEATURE_BITS))
    found, counts = np.unique(np.concatenate(ids).astype(np.int64), return_counts=True)
    values = np.log1p(counts) / np.log1p(max(total, 1)) if total else counts.astype(float)
    shares = np.array([upper / max(letters, 1), min(1.0, marks / max(total, 1)), 1.0])
    return np.concatenate([np.arange(PATTERNS), found + PATTERNS]), np.concatenate([shares, values])


_FEATURES = T.StructType().add("ids", T.ArrayType(T.IntegerType())).add("weights", T.ArrayType(T.FloatType()))


@F.arrow_udf(_FEATURES)
def _features(texts: pa.Array) -> pa.Array:
    found = [text_features(data) for data in text_bytes(texts)]
    return pa.StructArray.from_arrays(
        [
            pa.array([ids.astype(np.int32) for ids, _ in found], pa.list_(pa.int32())),
            pa.array([values.astype(np.float32) for _, values in found], pa.list_(pa.float32())),
        ],
        ["ids", "weights"],
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the classifier's features; without features every score is 0."""

    ids: np.ndarray
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that a text is toxic; a null text scores as an empty one."""
        ids, weights = self.ids, self.weights

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            table = np.zeros((1 << FEATURE_BITS) + PATTERNS)
            table[ids] = weights
            total = [float(values @ table[found]) for found, values in map(text_features, text_bytes(texts))]
            return pa.array(1 / (1 + np.exp(-np.clip(np.array(total, float), -500, 500))) if len(ids) else np.zeros(len(texts)))

        return score(text)


@dataclass(frozen=True)
class Sample:
    """Sparse features of the fitting texts: value `values[k]` of feature `ids[k]` in text `rows[k]`."""

    ids: np.ndarray
    values: np.ndarray
    rows: np.ndarray
    labels: np.ndarray


def label_model(votes: np.ndarray, labels: np.ndarray, passes: int = 20) -> np.ndarray:
    """Probability that each text is toxic, from voters (columns of 0 and 1) and reviewers' labels.

    A voter that does not fire abstains; the absence of any vote is a voter too.
    Reviewers are right with the probability LABEL_ACCURACY. Expectation maximisation estimates how often
    each voter fires on toxic and on clean texts. Voters that agree within a
    class depend on each other; a voter's evidence is divided by the number
    of votes it repeats.
    """
    voters = np.column_stack([votes, votes.sum(axis=1) == 0]).astype(np.float32)
    reviewed = np.where(labels == 1, 1, -1) * np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY))
    belief, share = np.where(labels == 1, 0.95, 0.05), np.ones(voters.shape[1])
    for _ in range(passes):
        rates, repeated = [], np.ones_like(share)
        for weight in (belief, 1 - belief):
            weight = (weight / weight.sum()).astype(np.float32)
            rate = (weight @ voters * len(voters) + 0.5) / (len(voters) + 1)
            centred = (voters - rate) * np.sqrt(weight)[:, None] / np.sqrt(rate * (1 - rate))
            repeated = np.maximum(repeated, (np.clip(centred.T @ centred, 0, 1) ** 2).sum(axis=0))
            rates.append(rate)
        share = 1 / repeated
        prior = np.log(belief.mean()) - np.log(1 - belief.mean())
        evidence = prior + reviewed + voters @ (share * (np.log(rates[0]) - np.log(rates[1])))
        belief = np.clip(1 / (1 + np.exp(-np.clip(evidence, -30, 30))), 1e-4, 1 - 1e-4)
    return belief


def _votes(sample: Sample, strength: np.ndarray) -> np.ndarray:
    """One column per lexicon feature and pattern: does the text have more of it than nearly all clean texts?"""
    lexicon = np.argsort(-strength)[:LEXICON_SIZE]
    lexicon = np.concatenate([np.arange(PATTERNS - 1), lexicon[strength[lexicon] > 0]])
    place = np.full(len(strength), -1)
    place[lexicon] = np.arange(len(lexicon))
    values = np.zeros((len(sample.labels), len(lexicon)), np.float32)
    held = place[sample.ids] >= 0
    values[sample.rows[held], place[sample.ids[held]]] = sample.values[held]
    return values > np.quantile(values[sample.labels == 0], 1 - CLEAN_VOTES, axis=0)


def telling_features(ids: np.ndarray, texts: np.ndarray, on_toxic: np.ndarray, toxic: int, clean: int, kept: int = 2000) -> tuple:
    """(ids, log ratio, strength) of the features whose share of toxic texts differs most from that of clean ones.

    `texts` and `on_toxic` count the labelled texts with each feature. The patterns are always kept.
    """
    ratio = np.log((on_toxic + 0.5) / (toxic + 1)) - np.log((texts - on_toxic + 0.5) / (clean + 1))
    strength = ratio / np.sqrt(1 / (on_toxic + 0.5) + 1 / (texts - on_toxic + 0.5))
    best = np.lexsort((ids, -np.abs(strength)))
    best = best[ids[best] >= PATTERNS][:kept]
    none = np.zeros(PATTERNS)
    return np.append(np.arange(PATTERNS), ids[best]), np.append(none, ratio[best]), np.append(none, strength[best])


def fit_sample(sample: Sample, ids: np.ndarray, ratio: np.ndarray, strength: np.ndarray, steps: int = 300) -> ToxicityModel:
    """The classifier for a sample of labelled texts, whose feature ids are places in `ids`."""
    n, size = len(sample.labels), len(ids)
    target = label_model(_votes(sample, strength), sample.labels)
    scale = np.minimum(np.abs(ratio), 4) * 3
    scale[:PATTERNS] = 1
    values = sample.values * scale[sample.ids]
    weights, slopes = np.zeros(size), np.full(size, 1e-12)
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.bincount(sample.rows, values * weights[sample.ids], minlength=n)))
        slope = np.bincount(sample.ids, values * ((guess - target) / n)[sample.rows], minlength=size) + 1e-5 * weights
        slopes += slope**2
        weights -= 0.3 * slope / np.sqrt(slopes)
    return ToxicityModel(ids, weights * scale)


def _only(wanted: np.ndarray):
    """Keeps the wanted features of a text; their ids become places in `wanted`."""

    @F.arrow_udf(_FEATURES)
    def only(features: pa.Array) -> pa.Array:
        ids, values = [], []
        place = np.full((1 << FEATURE_BITS) + PATTERNS, -1, np.int32)
        place[wanted] = np.arange(len(wanted))
        for row in features:
            at = place[row["ids"].values.to_numpy()]
            ids.append(at[at >= 0])
            values.append(row["weights"].values.to_numpy()[at >= 0])
        arrays = [pa.array(ids, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))]
        return pa.StructArray.from_arrays(arrays, ["ids", "weights"])

    return only


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", fit_rows: int = FIT_ROWS
) -> ToxicityModel:
    """Fits the classifier on at most `fit_rows` of the texts that `labels` marks 0 or 1.

    Rows without a label or key are left out. Without labelled texts of both
    kinds there is nothing to learn and the model scores every text 0.
    """
    known = labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    chosen = written(known.orderBy(F.xxhash64("id"), "id", "label").limit(fit_rows))
    rows = written(
        docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
        .join(F.broadcast(chosen), "id")
        .select("id", "label", _features("text").alias("features"))
    )
    n, toxic = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if toxic in (0, n):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0))
    counts = rows.select("label", F.explode("features.ids").alias("feature")).groupBy("feature")
    counts = counts.agg(F.count("label").alias("texts"), F.sum("label").alias("toxic")).where(F.col("texts") >= LEAST_TEXTS)
    found = counts.toArrow()
    telling = telling_features(*(found[c].to_numpy() for c in ("feature", "texts", "toxic")), toxic, n - toxic)
    table = rows.select("id", "label", _only(telling[0])("features").alias("f")).select("id", "label", "f.*").toArrow()
    table = table.take(np.lexsort((table["label"].to_numpy(), table["id"].to_numpy())))
    ids, weights = table["ids"].combine_chunks(), table["weights"].combine_chunks()
    sizes = np.diff(ids.offsets.to_numpy())
    places = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    return fit_sample(Sample(ids.flatten().to_numpy(), weights.flatten().to_numpy(), places, table["label"].to_numpy()), *telling)


def toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, score and predicted (1 from TOXIC_SCORE on) of every row; empty texts are scored too."""
    scored = docs.select(F.col(key), model.score(F.col(text)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
