"""Near-duplicate documents by banded MinHash, checked with odd sketches and full shingle sets.

Every text is hashed once into MinHash samples. Bands of samples name buckets
of possibly similar texts, and the samples folded into a parity bitmap (an
odd sketch) estimate a high similarity from the number of bits in which two
bitmaps differ. Pairs that pass the estimate are confirmed on their full
shingle sets.

A bucket's texts are first compared only with its smallest id. Texts left
outside that text's component are then compared, in blocks, with all others
that were compared with the same text. A block's task confirms close sketches
on the full sets and returns only links that join two components, so thousands
of near copies cost a comparison each and chains of copies still meet.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.llm.tables import written
from refundlens.llm.words import mix, ngram_hashes, text_bytes, word_hashes
from refundlens.operators.components import connected_components

#: A pair of similarity 0.8 shares none of the bands with a probability of 3 in a million.
BANDS, ROWS = 42, 6
SAMPLES = BANDS * ROWS
SKETCH_BITS = 1024
#: The estimate's standard error is about 0.027 near 0.8; pairs this far below still get the full comparison.
MARGIN = 0.12
#: Texts, and shingles of all its texts, in a block of the second pass; a longer text is a block's only excess.
BLOCK_ROWS, BLOCK_SHINGLES = 256, 1 << 18

_MULTIPLIERS = (mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SAMPLE_IDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64) << np.uint64(20))


def shingle_set(data: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles of `size` words."""
    return np.unique(ngram_hashes(word_hashes(data), size))


def minhash(shingles: np.ndarray) -> np.ndarray:
    """SAMPLES minima of the set under independent hash functions."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(values), 1024):
        np.minimum(lowest, (_MULTIPLIERS[:, None] * values[None, i : i + 1024]).min(axis=1), out=lowest)
    return lowest


def band_rows(similarity: float) -> int:
    """Samples per band, as many as still bring pairs of this similarity together as surely as ROWS does at 0.8."""
    return next((r for r in (ROWS, 4, 3, 2) if (1 - similarity**r) ** (SAMPLES // r) < 3e-6), 1)


def band_keys(samples: np.ndarray, size: int = ROWS) -> np.ndarray:
    """One bucket key per band of `size` samples."""
    rows = samples.reshape(-1, size).astype(np.uint64)
    keys = np.arange(1, len(rows) + 1, dtype=np.uint64)
    for i in range(size):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return keys.view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """The samples folded into SKETCH_BITS parity bits, as 64-bit integers."""
    places = mix(samples.astype(np.uint64) ^ _SAMPLE_IDS) % np.uint64(SKETCH_BITS)
    parity = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64)


def most_differing_bits(similarity: float) -> int:
    """Bits in which the sketches of two sets may differ for a pair worth the full comparison."""
    samples = 2 * SAMPLES * (1 - max(0.0, similarity - MARGIN))
    return math.ceil(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** samples))


def _describe(shingle_words: int, size: int):
    @F.arrow_udf("struct<n_shingles: bigint, digest: binary, bands: array<bigint>, sketch: array<bigint>>")
    def describe(texts: pa.Array) -> pa.Array:
        counts, digests, bands, sketches = [], [], [], []
        for data in text_bytes(texts):
            shingles = shingle_set(data, shingle_words)
            counts.append(len(shingles))
            if len(shingles):
                samples = minhash(shingles)
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(band_keys(samples, size))
                sketches.append(odd_sketch(samples))
            else:
                digests.append(None)
                bands.append(None)
                sketches.append(None)
        return pa.StructArray.from_arrays(
            [
                pa.array(counts, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
                pa.array(sketches, pa.list_(pa.int64())),
            ],
            ["n_shingles", "digest", "bands", "sketch"],
        )

    return describe


def _shingles(shingle_words: int):
    @F.arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(data, shingle_words).view(np.int64) for data in text_bytes(texts)], pa.list_(pa.int64()))

    return shingles


def _lists(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists in a row, and the number of the row that each value belongs to."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).view(kind), np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))


def _shared_shingles(left: pa.Table, right: pa.Table):
    """A function that gives, for a row of the left block, its number of shingles shared with each row of the right block."""
    values, rows = _lists(left.column("shingles"), np.int64)
    others, other_rows = _lists(right.column("shingles"), np.int64)
    common = np.intersect1d(values, others)
    places = lambda found: np.minimum(np.searchsorted(common, found), max(0, len(common) - 1))
    holds = np.zeros((len(common), right.num_rows), np.uint8)
    at = places(others)
    known = common[at] == others if len(common) else np.zeros(0, int)
    holds[at[known], other_rows[known]] = 1
    at, starts = places(values), np.searchsorted(rows, np.arange(left.num_rows + 1))
    known = common[at] == values if len(common) else np.zeros(len(values), bool)

    def shared(i: int) -> np.ndarray:
        own = slice(starts[i], starts[i + 1])
        return holds[at[own][known[own]]].sum(axis=0, dtype=np.int64)

    return shared


def _joining_links(percent: float, most_bits: int):
    """Links between texts of two blocks that reach the similarity, at most one for every two components that they join."""

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.rename_columns([c.removeprefix("other_") for c in right.column_names])
        found = []
        if left.num_rows and right.num_rows:
            sketches, others = (_lists(t.column("sketch"), np.uint64)[0].reshape(t.num_rows, -1) for t in (left, right))
            sizes, other_sizes = (t.column("n_shingles").to_numpy() for t in (left, right))
            components = np.concatenate([t.column("component_hash").to_numpy() for t in (left, right)])
            # Two texts outside are compared in one of the two orders of their blocks only.
            later = left.column("block")[0].as_py() > right.column("block")[0].as_py()
            skipped = right.column("outside").to_numpy() & later
            shared = _shared_shingles(left, right)
            for i in range(left.num_rows):
                others_of = components[left.num_rows :]
                near = ~skipped & (others_of != components[i])
                near &= np.bitwise_count(others ^ sketches[i]).sum(axis=1, dtype=np.int64) <= most_bits
                if near.any():
                    common = shared(i)
                    near &= 100 * common >= percent * (sizes[i] + other_sizes - common)
                    joined, first = np.unique(others_of[near], return_index=True)
                    found += [(i, int(j)) for j in np.flatnonzero(near)[first]]
                    components[np.isin(components, joined)] = components[i]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"x": left.column("id").take(pa.array(pairs[:, 0])), "y": right.column("id").take(pa.array(pairs[:, 1]))})

    return compare


def _confirmed(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int, most_bits: int) -> DataFrame:
    """The pairs (a, b) whose sketches are close and whose full sets reach the similarity."""
    side = lambda table, column, end: table.select(F.col("id").alias(end), F.col(column).alias(f"{column}_{end}"))
    close = written(
        pairs.join(side(sketches, "sketch", "b"), "b")
        .join(side(sketches, "sketch", "a"), "a")
        .where(F.expr(f"aggregate(zip_with(sketch_a, sketch_b, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x) <= {most_bits}"))
        .select("a", "b")
    )
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return written(
        close.join(side(sets, "shingles", "b"), "b")
        .join(side(sets, "shingles", "a"), "a")
        .withColumn("shared", shared)
        .where(100 * F.col("shared") >= percent * (F.size("shingles_a") + F.size("shingles_b") - F.col("shared")))
        .select("a", "b")
    )


def _compared(docs: DataFrame, key: str, text: str, shingle_words: int, percent: float) -> tuple[DataFrame, ...]:
    """The described rows, the smallest id of each shingle set, and the links (a, b) between those ids.

    The links come as those of the first pass, reduced to stars, and those of the second pass.
    """
    described = written(
        docs.select(F.col(key).alias("id"), _describe(shingle_words, band_rows(percent / 100))(F.col(text)).alias("found")).select("id", "found.*")
    )
    filled = described.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    sets_of_one = written(filled.groupBy("digest").agg(F.min("id").alias("first_id")))
    firsts = sets_of_one.select("digest", F.col("first_id").alias("id"))
    texts = written(filled.join(firsts, ["digest", "id"], "left_semi").dropDuplicates(["digest", "id"]))

    members = texts.select("id", F.explode("bands").alias("bucket"))
    buckets = written(
        members.groupBy("bucket").agg(F.min("id").alias("pivot"), F.count(F.lit(1)).alias("n")).where("n > 1")
    )
    shared = written(members.join(buckets, "bucket"))
    needed = written(shared.select("id").distinct())
    sets = written(
        docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
        .join(needed.hint("merge"), "id", "left_semi")
        .select("id", _shingles(shingle_words)(F.col("text")).alias("shingles"))
    )
    sketches = texts.select("id", "sketch")
    most_bits = most_differing_bits(percent / 100)

    stars = shared.where("id != pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    links = _confirmed(stars, sketches, sets, percent, most_bits)
    joined = connected_components(links).select(F.col("component").alias("a"), F.col("node").alias("b"))
    more = written(_unsettled(shared, joined, texts, sets, percent, most_bits))
    return described, sets_of_one, joined, more


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Groups documents whose shingle sets overlap by at least `percent` of their union.

    Returns one row per input row: the key, n_shingles (size of the text's set
    of distinct shingles of `shingle_words` words), component_id (smallest key
    reachable over such links, itself included) and kept (whether the row is
    that document). Words are runs of characters other than white space, A-Z
    read as a-z; a text with fewer words is one shingle of all of them.

    A null, empty or blank text has no shingles and is linked with nothing.
    A row without a key is linked with nothing, has a null component_id and is
    kept. Rows that share a key count as one document: equal rows get equal
    results. Other columns of docs are not read. No rows give no rows.
    """
    described, sets_of_one, joined, more = _compared(docs, key, text, shingle_words, percent)
    components = connected_components(joined.union(more))

    labelled = sets_of_one.join(components, F.col("first_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first_id").alias("component")
    )
    component_id = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (
        described.select("id", "n_shingles", "digest")
        .join(labelled, "digest", "left")
        .select(
            F.col("id").alias(key),
            "n_shingles",
            component_id.alias("component_id"),
            F.coalesce(component_id == F.col("id"), F.lit(True)).alias("kept"),
        )
    )


def _unsettled(shared: DataFrame, links: DataFrame, texts: DataFrame, sets: DataFrame, percent: float, most_bits: int) -> DataFrame:
    """Links (a, b) that the texts outside the component of their bucket's smallest id have with others compared with that id."""
    component_of = lambda end: links.select(F.col("b").alias(end), F.col("a").alias(f"{end}_component"))
    rows = written(
        shared.where("n > 2 and id != pivot")
        .select("pivot", "id")
        .distinct()
        .join(component_of("id"), "id", "left")
        .join(component_of("pivot"), "pivot", "left")
        .withColumn("component", F.coalesce("id_component", "id"))
        .withColumn("outside", F.col("component") != F.coalesce("pivot_component", "pivot"))
        .join(texts.select("id", "n_shingles", "sketch"), "id")
        .select("pivot", "id", F.xxhash64("component").alias("component_hash"), "outside", "n_shingles", "sketch")
    )
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES))
    mixed = written(
        rows.groupBy("pivot")
        .agg(F.max("outside").alias("open"), F.min("component_hash").alias("low"), F.max("component_hash").alias("high"), blocks.alias("blocks"))
        .where("open and low != high")
        .select("pivot", "blocks")
    )
    held = written(rows.join(mixed, "pivot").join(sets, "id").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")))
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = held.where("outside").withColumn("with", every_block)
    # Columns that both sides share would be left out of one of them.
    renamed = [F.col(c).alias(f"other_{c}") for c in held.columns]
    others = held.select("*", every_block.alias("from")).select(*renamed, "from")
    id_type = held.schema["id"].dataType.simpleString()
    return (
        met.groupBy("pivot", "block", "with")
        .cogroup(others.groupBy("other_pivot", "from", "other_block"))
        .applyInArrow(_joining_links(percent, most_bits), f"x {id_type}, y {id_type}")
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )
