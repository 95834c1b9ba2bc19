"""Mixing the sources of a corpus to target weights.

The words of each source are summed, a target is derived from its weight, and
the ratio of both is the rate at which its documents repeat: every document
is taken floor(rate) times, and once more with a probability equal to the
fraction. These draws are spread evenly over a source's documents in the order
of their size class and a seeded hash: reruns agree, and long and short
documents each get their share, so the sum stays close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refundlens.llm.tables import free_name, written
from refundlens.operators.ranking import global_rank
from refundlens.session import checkpoint_root

#: A source's words are repeated this many times at most.
MOST_REPEATS = 3
#: Documents of one source and size class are ranked in this many groups, by their hash.
CELL_SHARES = 32


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the controls tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, weight): the distinct sources by code point, null last, take the given weights in turn."""
    checkpoint_root(sources.sparkSession)
    order = [F.col("source").isNull(), F.col("source")]
    ranked = global_rank(sources.select("source").distinct(), order, "rank")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return ranked.select("source", F.get(cycle, ((F.col("rank") - 1) % len(weights)).cast("int")).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) for sizes(source, source_size) and weights(source, weight).

    The targets share the total size by weight. No target exceeds `most` times
    its source's size; what lies above is shared again among the others by
    weight until none exceeds it. A source without a positive weight gets 0.
    """
    share = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(0.0)
    other = weights.select(F.col("source").alias("of"), "weight")
    table = written(
        sizes.join(other, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", F.coalesce(share, F.lit(0.0)).alias("weight")
        )
    )
    limit = F.col("source_size") * float(most)
    total = table.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, None
    while level != before:
        full = F.col("weight") * F.lit(level) >= limit
        taken, free = table.agg(
            F.sum(F.when(full & (F.col("weight") > 0), limit)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not free:
            break
        before, level = level, (total - (taken or 0.0)) / free
    reached = F.when(F.col("weight") > 0, F.least(limit, F.col("weight") * F.lit(level))).otherwise(0.0)
    return table.select("source", "source_size", reached.alias("target"))


def mixture(
    docs: DataFrame,
    weights: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    most: int = MOST_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document.

    weights(source, weight) defaults to 1, 2, 3 in turn over the sources in
    order. Returns one row per input row: the key, size (words), source_size,
    target (words the mix should take of the source), copies and taken
    (copies times size). Null sources are one source; a null or empty text
    has size 0; equal rows are drawn alike. of_source is the row's source. Other
    columns of docs are not read. No rows give no rows.
    """
    rows = written(docs.select(F.col(key).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")))
    sizes = written(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = written(source_targets(sizes, cycling_weights(sizes) if weights is None else weights, most))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    spot = F.xxhash64(F.lit(seed), F.col("id"))
    cell = {"class": F.floor(8 * F.log2(F.col("size") + 1)), "share": F.pmod(spot, F.lit(CELL_SHARES))}
    rows = rows.withColumn("spot", spot).withColumns(cell)
    earlier = Window.partitionBy("source").orderBy("class", "share").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy("source", *cell).agg(F.count(F.lit(1)).alias("n"))
    start = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("source")), 11) / F.lit(float(1 << 53))
    placed = cells.select("source", *cell, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    same_source = lambda other: F.col("source").eqNullSafe(F.col(other))
    known = written(
        placed.join(targets.withColumnRenamed("source", "of"), same_source("of"))
        .select(F.col("source").alias("in"), *[F.col(c).alias(f"its_{c}") for c in cell], "before", "source_size", "target", rate.alias("rate"), start.alias("start"))
    )
    place = F.col("before") + F.rank().over(Window.partitionBy("source", *cell).orderBy("spot", "id"))
    fraction = F.col("rate") - F.floor("rate")
    extra = F.floor(F.col("start") + F.col("place") * fraction) - F.floor(F.col("start") + (F.col("place") - 1) * fraction)
    return (
        rows.join(known, same_source("in") & (F.col("class") == F.col("its_class")) & (F.col("share") == F.col("its_share")))
        .withColumn("place", place)
        .withColumn("copies", (F.floor("rate") + extra).cast("long"))
        .select(F.col("id").alias(key), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", F.col("source").alias("of_source"))
    )


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, key: str = "doc_id", source: str = "source", **options) -> DataFrame:
    """The rows of docs with their columns, each as often as the mix takes it. Options as in `mixture`.

    Rows that share key and source are all taken as often as the most frequent of them.
    """
    id, of, times = (free_name(docs, stem) for stem in ("id", "of", "copies"))
    drawn = mixture(docs, weights, key, source=source, **options).groupBy(F.col(key).alias(id), F.col("of_source").alias(of))
    copies = written(drawn.agg(F.max("copies").alias(times)).where(F.col(times) > 0)).hint("merge")
    rows = docs.join(copies, F.col(f"`{key}`").eqNullSafe(F.col(id)) & F.col(f"`{source}`").eqNullSafe(F.col(of))).drop(id, of)
    return rows.withColumn(times, F.explode(F.array_repeat(F.lit(0), F.col(times).cast("int")))).drop(times)
