"""Exact duplicate documents, found through an extendible-hash index on shared files.

Texts are keyed by a 64-bit hash. The directory of the index starts with one
bucket; as long as a bucket holds more entries than allowed, the directory
doubles and the bucket splits by one more leading bit of the hash. Every
bucket is thus a key range that one task owns and writes as one page.
Within its bucket, texts of equal hash form a chain and are compared byte by
byte: an entry stands for one text. Copies are combined before they are
shuffled, so a text with very many copies costs each task one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundlens.llm.tables import free_name, lower_ascii, written

#: Entries (distinct texts) of a bucket at most.
BUCKET_ENTRIES = 1_000_000


def leading_bits(value: Column, bits: int) -> Column:
    """The first bits of a 64-bit hash as a number from 0."""
    return F.shiftrightunsigned(value, 64 - bits) if bits else F.lit(0).cast("long")


def directory(hashes: DataFrame, most: int = BUCKET_ENTRIES) -> tuple[DataFrame, int]:
    """The index's directory for the column `hash`: (slot, bucket) for each of 2**depth slots, and that depth.

    A bucket is named by its first slot. Equal hashes belong to one chain and count once.
    """
    chains = written(hashes.select("hash").distinct())
    depth, open_slots, closed = 0, None, []
    while True:
        slots = chains.withColumn("slot", leading_bits(F.col("hash"), depth))
        if open_slots is not None:
            slots = slots.join(open_slots, F.shiftrightunsigned("slot", 1) == F.col("full"), "left_semi")
        counts = written(slots.groupBy("slot").agg(F.count(F.lit(1)).alias("n")))
        closed.append((depth, counts.where(F.col("n") <= most).select("slot")))
        open_slots = counts.where(F.col("n") > most).select(F.col("slot").alias("full"))
        if open_slots.isEmpty():
            break
        depth += 1
    entries = None
    for bits, slots in closed:
        width = 1 << (depth - bits)
        first = F.col("slot") * width
        part = slots.select(F.explode(F.sequence(first, first + (width - 1))).alias("slot"), first.alias("bucket"))
        entries = part if entries is None else entries.union(part)
    return written(entries), depth


def build_index(docs: DataFrame, key: str, text: str, most: int = BUCKET_ENTRIES) -> DataFrame:
    """One entry per distinct text: bucket, hash, text_sha256, keep_id (largest key) and group_size.

    The directory places every text by its hash; copies are found within the
    bucket. The entries are written bucket by bucket, in the order of their hashes.
    """
    bodies = docs.select(F.col(key).alias("id"), lower_ascii(F.col(text)).alias("body")).withColumn("hash", F.xxhash64("body"))
    slots, depth = directory(bodies, most)
    entries = written(
        bodies.withColumn("slot", leading_bits(F.col("hash"), depth))
        .join(slots, "slot")
        .groupBy("bucket", "hash", "body")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("bucket", "hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return written(entries.repartition("bucket").sortWithinPartitions("bucket", "hash"))


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", most: int = BUCKET_ENTRIES) -> DataFrame:
    """Each row's group of equal texts, A-Z read as a-z and a null text as an empty one.

    Returns one row per input row: the key, keep_id (the group's largest key),
    group_size (its rows), kept (whether the row has that key) and text_sha256
    (of the normalised text). Rows with equal key and text get equal results.
    Rows without a key are kept only where no row of the group has one. Other
    columns of docs are not read. No rows give no rows.
    """
    index = build_index(docs, key, text, most).drop("bucket")
    body = lower_ascii(F.col("text"))
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).select(
        "id", F.xxhash64(body).alias("hash"), F.sha2(body, 256).alias("text_sha256")
    )
    return rows.join(index, ["hash", "text_sha256"]).select(
        F.col("id").alias(key),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", most: int = BUCKET_ENTRIES) -> DataFrame:
    """The rows of docs with their columns, one for each distinct text: the one with the largest key.

    Of rows that share key and text, one stays. The index names the survivors,
    so a row's other columns are read only once it is known to stay.
    """
    kept_id, digest = free_name(docs, "keep_id"), free_name(docs, "digest")
    chosen = build_index(docs, key, text, most).select(F.col("keep_id").alias(kept_id), F.col("text_sha256").alias(digest))
    own_digest = F.sha2(lower_ascii(F.col(text)), 256)
    kept = docs.join(chosen, F.col(f"`{key}`").eqNullSafe(F.col(kept_id)) & (own_digest == F.col(digest)), "left_semi")
    if docs.groupBy(key).count().where("count > 1").isEmpty():
        return kept
    return kept.withColumn(digest, own_digest).dropDuplicates([key, digest]).drop(digest)
