"""Complaint-text analytics: frequent terms, scripted reuse and near copies.

Texts are processed whole. Grouping is by text hash rather than by the text
itself, so kilobyte-long complaints are not shuffled as keys. Near copies are
found by an exact set-similarity join that returns one row per text and block
of others, never the pairs themselves.
"""

from __future__ import annotations

import functools
import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from refundlens.session import written
from refundlens.sources.tables import distinct_orders

# A term: a maximal run of Unicode letters, combining marks and decimal digits.
TERM_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"

#: Texts of one rare word that are compared at once.
BLOCK_TEXTS = 256


def _nfc_lower_batch(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t.lower()))


@functools.cache
def _nfc_lower_udf():
    return pandas_udf(_nfc_lower_batch, "string")


def nfc_lower(c):
    """Unicode lower-casing followed by NFC normalization, one Arrow batch at a time.

    Spark has no Unicode normalization function, so this one step runs as a
    vectorized pandas UDF; everything around it stays in Spark expressions.
    """
    return _nfc_lower_udf()(F.col(c) if isinstance(c, str) else c)


def normalized_text(c):
    """Complaint text trimmed, inner white space collapsed to one space, lower-cased."""
    collapsed = F.regexp_replace(F.col(c), r"(?U)\s+", " ")
    return F.lower(F.trim(collapsed))


def complaint_term_counts(orders: DataFrame, k: int = 50) -> DataFrame:
    """The k most frequent terms of refund complaints: orders using each and total occurrences."""
    o = distinct_orders(orders, "Refund_Requested", "Complaint_Text").where(
        F.col("Refund_Requested") & F.col("Complaint_Text").isNotNull()
    )
    terms = o.select("ID", F.explode(F.regexp_extract_all(nfc_lower("Complaint_Text"), F.lit(TERM_PATTERN), 0)).alias("term"))
    per_order = terms.groupBy("ID", "term").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_order.groupBy("term")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("n").alias("occurrences"))
        .orderBy(F.col("orders").desc(), F.col("term").asc())
        .limit(k)
    )


def complaint_texts(orders: DataFrame) -> DataFrame:
    """Distinct orders with a non-empty normalized complaint and its SHA-256 hash."""
    o = distinct_orders(orders, "Customer_ID", "Complaint_Text").where(F.col("Complaint_Text").isNotNull())
    norm = o.select("ID", "Customer_ID", normalized_text("Complaint_Text").alias("text")).where(F.col("text") != "")
    return norm.withColumn("text_hash", F.sha2(F.col("text"), 256))


def reused_complaint_texts(orders: DataFrame, min_customers: int = 2) -> DataFrame:
    """Normalized complaint texts used word for word by at least min_customers customers."""
    t = complaint_texts(orders)
    per = t.groupBy("text_hash").agg(
        F.count_distinct("Customer_ID").alias("customers"),
        F.count_distinct("ID").alias("orders"),
        F.max(F.length("text")).cast("long").alias("chars"),
    )
    return per.where(F.col("customers") >= F.lit(min_customers))


def _by_rare_word(texts: DataFrame, threshold: float) -> DataFrame:
    """Each text once per word of its rarest ones: any two sets that reach the threshold share one of these.

    Of a set of n words, a similar set holds at least threshold * n. Leaving
    out one word less than that, in one common order of all words, still
    leaves a shared word.
    """
    uses = texts.select("text_hash", F.explode("words").alias("word"))
    ranks = written(uses.groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    rarest_first = F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked")
    kept = F.size("ranked") - F.ceil(F.round(F.lit(threshold) * F.size("ranked"), 9)).cast("int") + 1
    rare = uses.join(ranks, "word").groupBy("text_hash").agg(rarest_first).select("text_hash", F.explode(F.slice("ranked", F.lit(1), kept)).alias("of"))
    return rare.where("of.n > 1").select("text_hash", F.col("of.word").alias("rare"))


def _nearest_customers(threshold: float):
    """For each text of the left block: its similar texts with the smallest first and the largest last customer."""

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        left, right = (t.rename_columns([c.removeprefix("other_") for c in t.column_names]).to_pandas() for t in (left, right))
        found = []
        if len(left) and len(right):
            sizes = right["words"].map(len).to_numpy()
            words, rows = np.concatenate(right["words"].to_list()), np.repeat(np.arange(len(right)), sizes)
            order = {end: right.assign(place=np.arange(len(right))).sort_values([end, "text_hash"])["place"].to_numpy() for end in ("first", "last")}
            for text, own in zip(left["text_hash"], left["words"], strict=True):
                shared = np.bincount(rows[np.isin(words, own)], minlength=len(right))
                similarity = shared / (len(own) + sizes - shared)
                near = (similarity >= threshold) & (right["text_hash"] != text).to_numpy()
                if near.any():
                    low, high = order["first"][near[order["first"]]][0], order["last"][near[order["last"]]][-1]
                    match = lambda i, end: {"customer": right[end].iat[i], "text_hash": right["text_hash"].iat[i], "similarity": float(similarity[i])}
                    found.append({"text_hash": text, "low": match(low, "first"), "high": match(high, "last")})
        one = pa.struct([("customer", pa.string()), ("text_hash", pa.string()), ("similarity", pa.float64())])
        return pa.Table.from_pylist(found, pa.schema([("text_hash", pa.string()), ("low", one), ("high", one)]))

    return compare


def near_duplicate_complaints(orders: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Customers whose complaint texts are near copies of another customer's text.

    Distinct normalized texts are near copies if the Jaccard similarity of
    their word sets reaches the threshold. Returns one row per customer and
    text with a near copy that another customer sent, and names one such copy,
    so the result stays linear in the texts. Identical texts (exact reuse) are
    not near copies of each other.

    Columns: Customer_ID, matched_customer_id, text_hash, matched_text_hash, similarity.
    """
    t = complaint_texts(orders)
    users = written(t.select("text_hash", "Customer_ID").distinct())
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(TERM_PATTERN), 0), lambda w: F.xxhash64(w)))
    texts = written(t.select("text_hash", "text").distinct().select("text_hash", words.alias("words")).where(F.size("words") > 0))
    # The first and last customer of a text: one of them is another customer, if the text has one.
    ends = users.groupBy("text_hash").agg(F.min("Customer_ID").alias("first"), F.max("Customer_ID").alias("last"))

    places = written(_by_rare_word(texts, threshold))
    groups = places.groupBy("rare").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).alias("blocks"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    held = written(
        places.join(groups, "rare").join(texts, "text_hash").join(ends, "text_hash").withColumn("block", F.pmod(F.xxhash64("text_hash"), "blocks"))
    )
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = held.withColumn("with", every_block)
    # Columns that both sides share would be left out of one of them.
    right = held.select("*", every_block.alias("from")).select(*[F.col(c).alias(f"other_{c}") for c in held.columns], "from")
    one = "struct<customer: string, text_hash: string, similarity: double>"
    matches = (
        left.groupBy("rare", "block", "with")
        .cogroup(right.groupBy("other_rare", "from", "other_block"))
        .applyInArrow(_nearest_customers(threshold), f"text_hash string, low {one}, high {one}")
        .groupBy("text_hash")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    match = F.when(F.col("low.customer") != F.col("Customer_ID"), F.col("low")).otherwise(F.col("high"))
    return (
        matches.join(users, "text_hash")
        .withColumn("match", match)
        .where(F.col("match.customer") != F.col("Customer_ID"))
        .select(
            "Customer_ID",
            F.col("match.customer").alias("matched_customer_id"),
            "text_hash",
            F.col("match.text_hash").alias("matched_text_hash"),
            "match.similarity",
        )
    )
