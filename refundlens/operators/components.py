"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.session import written


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, component))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links(a, b) but the smallest of its component, which is the one named.

    Each pass moves a node's larger neighbours, then its smaller ones, to the
    smallest neighbour, until the links are stars around the component's
    smallest node. A node with very many links is only ever reduced to a
    minimum and joined back, so no task holds its neighbours. Self-links and
    links with a null end are ignored; an empty link table gives an empty result.
    """
    stars = written(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .distinct()
    )
    before, now = None, _fingerprint(stars)
    while now != before:
        both = stars.union(stars.select("component", "node"))
        lowest = written(both.groupBy("node").agg(F.min("component").alias("lowest")))
        large = written(
            both.join(lowest, "node")
            .where(F.col("component") > F.col("node"))
            .select(F.col("component").alias("node"), F.least("lowest", "node").alias("component"))
            .distinct()
        )
        lowest = written(large.groupBy("node").agg(F.min("component").alias("lowest")))
        stars = written(
            large.join(lowest, "node")
            .select(
                F.when(F.col("component") == F.col("lowest"), F.col("node")).otherwise(F.col("component")).alias("node"),
                F.col("lowest").alias("component"),
            )
            .distinct()
        )
        before, now = now, _fingerprint(stars)
    return stars
