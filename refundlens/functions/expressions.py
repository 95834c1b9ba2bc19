"""Column expressions shared by every job.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from refundlens.config import REFUND_REASONS

MONEY = "decimal(18,2)"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c, digits: int) -> Column:
    """Round a double half-to-even the way NumPy does: rint(x * 10^d) / 10^d."""
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def idiv(a, b) -> Column:
    """Integral division that truncates toward zero, exact for longs."""
    return F.call_function("div", col(a), col(b))


def half_up_ratio(num, den, digits: int = 2) -> Column:
    """num / den rounded half away from zero to `digits` places, computed exactly.

    Both arguments must be integral (long or decimal with scale 0). The result
    is the double nearest to the exactly rounded decimal, as a SQL ``ROUND`` on
    a numeric would return it. A zero or null denominator gives null.
    """
    n = col(num).cast("decimal(38,0)")
    d = col(den).cast("decimal(38,0)")
    scale = F.lit(10 ** digits).cast("decimal(38,0)")
    q = idiv(F.abs(n) * scale * 2 + d, d * 2)
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, signed.cast("double") / F.lit(float(10 ** digits)))


def half_up_int(num, den) -> Column:
    """Integral num / den rounded half away from zero, as a long."""
    n = col(num).cast("decimal(38,0)")
    d = col(den).cast("decimal(38,0)")
    q = idiv(F.abs(n) * 2 + d, d * 2)
    return F.when(d > 0, F.when(n < 0, -q).otherwise(q).cast("long"))


def percent(k, n) -> Column:
    """k / n * 100 as a double, in that order of operations; null when n is 0."""
    return F.try_divide(col(k).cast("double"), col(n).cast("double")) * F.lit(100.0)


def money(c) -> Column:
    """A rupee amount as an exact two-decimal number."""
    return col(c).cast(MONEY)


def money_sum(c) -> Column:
    """Exact total of rupee amounts, independent of partitioning and order."""
    return F.sum(money(c)).cast(MONEY)


def cents(c) -> Column:
    """A rupee amount as a whole number of paise (long)."""
    return (money(c) * 100).cast("long")


def money_times(amount, share) -> Column:
    """amount * share rounded half away from zero to cents, as decimal(18,2)."""
    share_lit = F.lit(Decimal(str(share)))
    return F.round(col(amount) * share_lit, 2).cast(MONEY)


def canonical_reason(c) -> Column:
    """Refund reason trimmed and matched ignoring case to its canonical label.

    Anything that is not one of the six labels becomes null.
    """
    pairs = []
    for label in REFUND_REASONS:
        pairs += [F.lit(label.lower()), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), F.lower(F.trim(col(c))))


def city_key(c) -> Column:
    """City grouping key: trimmed and lower-cased; blank becomes null."""
    k = F.lower(F.trim(col(c)))
    return F.when(k != "", k)


def trimmed_or_null(c) -> Column:
    """Trimmed text; blank becomes null."""
    t = F.trim(col(c))
    return F.when(t != "", t)


def parse_dayfirst(c, strict: bool = False) -> Column:
    """Parse day-first date text: d-m-yyyy or d/m/yyyy, leading zeros optional.

    Impossible days (31-02-2025) do not parse. With ``strict`` a non-null text
    that does not parse stops the job with an error naming the value.
    """
    text = F.trim(col(c))
    parsed = F.coalesce(F.try_to_date(text, "d-M-yyyy"), F.try_to_date(text, "d/M/yyyy"))
    if not strict:
        return parsed
    bad = col(c).isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("unparseable day-first date: "), col(c)))).otherwise(parsed).cast("date")


def score_tier(score, tiers) -> Column:
    """Right-closed bins of a score; scores outside every bin give null."""
    s = col(score)
    expr = None
    for label, lo, hi in tiers:
        cond = (s > F.lit(lo)) & (s <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def rate_tier(rate) -> Column:
    """Refund-rate tier: above 30 High Risk, above 10 Medium Risk, else Low Risk."""
    from refundlens.config import RATE_TIER_DEFAULT, RATE_TIERS

    r = col(rate)
    expr = None
    for label, threshold in RATE_TIERS:
        cond = r > F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(RATE_TIER_DEFAULT))


def uniform(seed: int, salt: str, key) -> Column:
    """Deterministic uniform draw in [0, 1) keyed by a value, not by row order.

    The first 32 bits of MD5("seed:salt:key") divided by 2^32. The same key
    gives the same draw however the data is partitioned.
    """
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), col(key).cast("string")))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("long").cast("double") / F.lit(float(2 ** 32))


def customer_id(i) -> Column:
    """Customer id text: CUST plus the number zero-padded to five digits."""
    return F.format_string("CUST%05d", col(i))


def hours_between(start, end) -> Column:
    """Elapsed hours between two timestamps, with microsecond precision."""
    micros = F.unix_micros(col(end).cast("timestamp")) - F.unix_micros(col(start).cast("timestamp"))
    return micros.cast("double") / F.lit(3600.0 * 1e6)


def seconds_between(start, end) -> Column:
    """Whole seconds from start to end, truncated toward zero."""
    micros = F.unix_micros(col(end).cast("timestamp")) - F.unix_micros(col(start).cast("timestamp"))
    return idiv(micros, F.lit(1000000))
