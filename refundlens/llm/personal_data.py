"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust their score.

E-mail and IP addresses, payment cards and phone numbers are reported wherever
pattern and validator agree. Bank account and national identity numbers are
easily confused with other codes; they are reported only if their score, with
the words around them, reaches the threshold.

The patterns use possessive quantifiers, which find the same matches and keep
the time proportional to the text's length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before and after a span in which context words count.
CONTEXT = 40
#: Spans of the scored kinds need this much.
LEAST_SCORE = 0.6


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            F.when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2)
        ),
    )
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.coalesce(v, F.lit(0))) % 10 == 0


def passes_mod_97(match: Column) -> Column:
    """Whether an international bank account number has the right check digits."""
    code = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substr(code, F.lit(5)), F.substr(code, F.lit(1), F.lit(4)))
    rest = F.aggregate(
        F.regexp_extract_all(moved, F.lit("[0-9A-Z]"), F.lit(0)),
        F.lit(0),
        lambda r, c: F.when(c >= "A", r * 100 + F.ascii(c) - 55).otherwise(r * 10 + F.ascii(c) - 48) % 97,
    )
    return rest == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; `scored` kinds need LEAST_SCORE, the others only their validator."""

    name: str
    pattern: str
    valid: object
    score: float
    context: str
    scored: bool = False


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
        0.9,
        "mail|contact|write",
    ),
    Kind("ip", r"[0-9]++(?:\.[0-9]++){3}", lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), 0.6, "ip|host|server|address"),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?+[0-9])++",
        lambda m: F.length(_digits(m)).between(14, 19) & passes_luhn(_digits(m)),
        0.8,
        "card|credit|visa|payment|karte|tarjeta|carte",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(10, 15),
        0.7,
        "phone|call|tel|mobile|fax",
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        passes_mod_97,
        0.7,
        "iban|account|bank|konto|cuenta|compte",
        True,
    ),
    Kind(
        "national_id",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        lambda m: F.lit(True),
        0.4,
        "ssn|social security|national id|tax id",
        True,
    ),
)

_SPAN = "array<struct<start: bigint, rank: int, end: bigint, kind: string, score: double>>"


def _found(text: Column, matches: Column, rank: int, kind: Kind) -> Column:
    """Spans of one kind. The text between the matches gives their positions and their context."""
    gaps = F.split(text, kind.pattern, -1)
    proposed = F.transform(matches, lambda m, i: F.struct(m.alias("match"), F.get(gaps, i).alias("before"), F.get(gaps, i + 1).alias("after")))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["before"])
        end = start + F.length(x["match"])
        near = F.lower(F.concat_ws(" ", F.right(x["before"], F.lit(CONTEXT)), F.left(x["after"], F.lit(CONTEXT))))
        score = F.lit(kind.score) + F.when(near.rlike(rf"\b(?:{kind.context})"), 0.3).otherwise(0.0)
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"), F.least(score, F.lit(1.0)).alias("score")
        )
        holds = kind.valid(x["match"]) & ((score >= LEAST_SCORE) if kind.scored else F.lit(True))
        added = F.when(holds, F.array(span)).otherwise(F.array().cast(_SPAN))
        return F.struct(end.alias("at"), F.concat(state["spans"], added).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPAN).alias("spans"))
    return F.when(F.size(matches) > 0, F.aggregate(proposed, start, step, lambda s: s["spans"])).otherwise(F.array().cast(_SPAN))


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and `found`, an array of (start, rank, end, kind, score) in the order of start and kind.

    Positions count code points from 0, the end is exclusive. The matches of a
    kind do not overlap; a match that its validator rejects is dropped and the
    search goes on behind it. There is one row per input row; a null or
    empty text has an empty array. Other columns of docs are not read.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    matches = [F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)).alias(f"m{i}") for i, k in enumerate(KINDS)]
    rows = rows.select("id", "text", *matches)
    found = F.concat(*[_found(F.col("text"), F.col(f"m{i}"), i, k) for i, k in enumerate(KINDS)])
    return rows.select(F.col("id").alias(key), F.array_sort(found).alias("found"))


def span_summary(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts per confirmed kind and the spans as text, `kind:start:end` joined by commas."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = [k.name for k in KINDS if not k.scored]
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        key,
        *[count(kind) for kind in base],
        F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
