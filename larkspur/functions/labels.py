"""Labels, integer arithmetic and date spans used by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cost bands of product_cost_segments: (label, lower bound, upper bound), both
# inclusive, either may be open; the first band that matches wins, so a cost of
# 500 is "100-500".  Costs are integers, so "below 100" is "at most 99".
COST_BANDS = (
    ("Below 100", None, 99),
    ("100-500", 100, 500),
    ("500-1000", 500, 1000),
)
COST_BAND_DEFAULT = "Above 1000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column | str, b: Column | str) -> Column:
    """Integer division truncated toward zero; NULL when either side is NULL."""
    return F.call_function("div", _col(a), _col(b))


def band(
    c: Column | str,
    bands: Sequence[tuple[str, int | None, int | None]] = COST_BANDS,
    default: str = COST_BAND_DEFAULT,
) -> Column:
    """Label a number by the first band containing it; NULL takes ``default``.

    A band (label, lo, hi) holds lo <= x <= hi; an open bound is None.
    """
    value = _col(c)
    out = None
    for label, lo, hi in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (value >= F.lit(lo))
        if hi is not None:
            cond = cond & (value <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def label_by_sign(diff: Column | str, pos: str, neg: str, other: str) -> Column:
    """``pos`` for > 0, ``neg`` for < 0, ``other`` for zero and NULL."""
    d = _col(diff)
    return F.when(d > 0, F.lit(pos)).when(d < 0, F.lit(neg)).otherwise(F.lit(other))


def segment_customer(
    lifespan: Column | str, spend: Column | str, months: int = 12, amount: int = 5000
) -> Column:
    """VIP: lifespan > months and spend > amount; Regular: lifespan > months and
    spend < amount; New otherwise (spend exactly ``amount``, NULLs, short lives)."""
    life, total = _col(lifespan), _col(spend)
    long_lived = life > F.lit(months)
    return (
        F.when(long_lived & (total > F.lit(amount)), F.lit("VIP"))
        .when(long_lived & (total < F.lit(amount)), F.lit("Regular"))
        .otherwise(F.lit("New"))
    )


def month_span(first: Column | str, last: Column | str) -> Column:
    """Number of month boundaries from ``first`` to ``last``."""
    a, b = _col(first), _col(last)
    return (F.lit(12) * (F.year(b) - F.year(a)) + F.month(b) - F.month(a)).cast("int")


def percent_text(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole, rounded half away from zero to two places, written
    without trailing zeros and followed by '%'; just '%' when undefined.

    The rounding is exact: it works on whole hundredths of a percent in
    38-digit decimals, so no floating-point error can move a half.
    """
    num = _col(part).cast("decimal(38,0)") * F.lit(10000)
    den = F.nullif(_col(whole).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    quotient = int_div(num, den)
    remainder = num - quotient * den
    away = F.when(F.abs(remainder) * 2 >= F.abs(den), F.signum(num) * F.signum(den)).otherwise(0)
    hundredths = (quotient + away.cast("long")).cast("decimal(38,0)")
    text = (hundredths / F.lit(100)).cast("decimal(38,2)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
    return F.concat(F.coalesce(trimmed, F.lit("")), F.lit("%"))
