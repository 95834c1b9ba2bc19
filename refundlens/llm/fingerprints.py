"""Document fingerprints that stay close when a text is partly changed.

A fingerprint counts the text's hashed byte triplets in 256 buckets and notes
for each bucket in which quartile of all buckets its count lies, after one
byte for the text's length. The likeness of two fingerprints falls with the
sum of their quartile differences and the difference in length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refundlens.llm.words import text_bytes

BUCKETS = 256
#: Difference from which two fingerprints count as wholly unlike: that of unrelated quartiles.
MOST_DIFFERENCE = 1.25 * BUCKETS
#: Bytes handled at once.
BLOCK = 1 << 20


def digest(data: np.ndarray) -> np.ndarray:
    """65 bytes: the length on a logarithmic scale, then four quartile codes a byte."""
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, max(0, len(data) - 2), BLOCK):
        part = data[start : start + BLOCK + 2].astype(np.uint32)
        triplets = part[:-2] | part[1:-1] << np.uint32(8) | part[2:] << np.uint32(16)
        counts += np.bincount((triplets * np.uint32(0x9E3779B1)) >> np.uint32(24), minlength=BUCKETS)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = np.searchsorted(quartiles, counts, side="left").astype(np.uint8).reshape(-1, 4)
    packed = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return np.concatenate([[min(255, round(8 * np.log2(len(data) + 1)))], packed]).astype(np.uint8)


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text in hexadecimal; null counts as empty."""
    return pa.array([digest(data).tobytes().hex() for data in text_bytes(texts)], pa.string())


@F.arrow_udf(T.DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """1 for equal fingerprints, falling to 0 at MOST_DIFFERENCE."""
    rows = [np.frombuffer(bytes.fromhex("".join(side.to_pylist())), np.uint8).reshape(len(side), -1) for side in (left, right)]
    codes = [np.stack([r[:, 1:] >> s & 3 for s in (0, 2, 4, 6)]).astype(np.int16) for r in rows]
    lengths = np.abs(rows[0][:, 0].astype(float) - rows[1][:, 0]) if len(left) else np.zeros(0)
    difference = np.abs(codes[0] - codes[1]).sum(axis=(0, 2)) + lengths
    return pa.array(1 - np.minimum(difference, MOST_DIFFERENCE) / MOST_DIFFERENCE)


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Adds next_<column>: the values of the next row by descending integer key; after the last comes the first.

    The keys are cut into ranges of about equal size. Only the first row of
    each range is copied into the range before, so no task needs the whole order.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col(key), F.lit(-(1 << 63))).cast("long")
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    cuts = docs.select(order.alias("k")).agg(F.percentile_approx("k", shares, F.lit(20 * ranges))).first()[0] or []
    cuts = F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<bigint>")
    rows = docs.select("*", order.alias("_order"), F.lit(0).alias("_copy"))
    rows = rows.withColumn("_range", F.size(F.filter(cuts, lambda c: c > F.col("_order"))))
    heads = rows.groupBy("_range").agg(F.max("_order").alias("_head")).orderBy("_range").collect()
    if not heads:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    before = {h["_head"]: heads[i - 1]["_range"] for i, h in enumerate(heads)}
    place = docs.sparkSession.createDataFrame(list(before.items()), "_order long, _before int")
    copies = rows.join(F.broadcast(place), "_order").withColumn("_range", F.col("_before")).withColumn("_copy", F.lit(1))
    turn = Window.partitionBy("_range").orderBy("_copy", F.desc("_order"), *columns)
    following = [F.lead(c).over(turn).alias(f"next_{c}") for c in columns]
    found = rows.unionByName(copies.drop("_before")).select("*", *following)
    return found.where("_copy = 0").drop("_order", "_copy", "_range")


def edited_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of a copy whose second half comes from the next document.

    The copy replaces the last half of the characters (rounded down) by as many
    first characters of the next document, or all it has. Returns one row per
    input row: the key, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the copy's and
    to the next document's fingerprint). A null text is empty. The only
    row of a table is its own next one. Other columns of docs are not read.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = with_next(rows.withColumn("fingerprint", fingerprint("text")), "id", ["text", "fingerprint"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = rows.select(
        "id",
        n.cast("long").alias("n_chars"),
        "fingerprint",
        "next_fingerprint",
        F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)).alias("edited"),
    )
    edited = edited.select("*", F.sha2("edited", 256).alias("edited_sha256"), fingerprint("edited").alias("edited_fingerprint"))
    return edited.select(
        F.col("id").alias(key),
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
