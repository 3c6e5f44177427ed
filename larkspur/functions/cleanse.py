"""Cleansing rules that turn raw extract values into silver values."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from larkspur.functions.labels import int_div

# Code tables applied by decode_codes: cleaned code -> label.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
CRM_GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER = {"F": "FEMALE", "FEMALE": "FEMALE", "M": "MALE", "MALE": "MALE"}

# Country values expanded by standardize_values: upper-cased code -> name.
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}

MISSING = "n/a"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Remove leading and trailing spaces (U+0020 only); NULL stays NULL."""
    return F.trim(_col(c))


def decode_codes(c: Column | str, mapping: Mapping[str, str], default: str = MISSING) -> Column:
    """Look up the trimmed, upper-cased code; unknown, blank and NULL give ``default``."""
    code = F.upper(F.trim(_col(c)))
    out = None
    for key, label in mapping.items():
        cond = code == F.lit(key)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


def standardize_values(
    c: Column | str, mapping: Mapping[str, str] = COUNTRY_CODES, missing: str = MISSING
) -> Column:
    """Expand known codes (compared trimmed and case-blind); blank or NULL give
    ``missing``; any other value passes through trimmed with its case kept."""
    trimmed = F.trim(_col(c))
    code = F.upper(trimmed)
    out = F.when(trimmed.isNull() | (trimmed == F.lit("")), F.lit(missing))
    for key, label in mapping.items():
        out = out.when(code == F.lit(key.upper()), F.lit(label))
    return out.otherwise(trimmed)


def split_composite_key(c: Column | str, head: int = 5, tail_from: int = 7) -> tuple[Column, Column]:
    """Split a composite product key into (category id, product key).

    Characters 1..head with '-' replaced by '_' form the category id; characters
    tail_from onward form the product key (empty when the key is shorter).
    """
    key = _col(c)
    category = F.replace(F.substring(key, 1, head), F.lit("-"), F.lit("_"))
    product = F.substr(key, F.lit(tail_from))
    return category, product


def fill_default(c: Column | str, value: int = 0) -> Column:
    """Replace NULL by ``value``; other values, negatives included, are kept."""
    return F.coalesce(_col(c), F.lit(value))


def strip_prefix(c: Column | str, prefix: str = "NAS") -> Column:
    """Remove one leading ``prefix``, matched regardless of case."""
    value = _col(c)
    n = len(prefix)
    return F.when(
        F.upper(F.substring(value, 1, n)) == F.lit(prefix.upper()),
        F.substr(value, F.lit(n + 1)),
    ).otherwise(value)


def remove_separator(c: Column | str, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def parse_int_date(c: Column | str) -> Column:
    """Read a yyyymmdd integer as a date.

    NULL, 0, a value whose text is not exactly eight characters, and an
    impossible calendar date all give NULL.  The digits are split with integer
    arithmetic: the first of the month plus day - 1 days is always a real date,
    and it is the wanted one exactly when it stays in that month.  This is
    several times faster than formatting and parsing text and never raises.
    The expression is kept small: Java does not compile generated methods
    beyond 8,000 bytes, and a sales line has three dates.
    """
    x = _col(c).try_cast("int")
    years, months, day = int_div(x, F.lit(10000)), int_div(x, F.lit(100)), x % 100
    # ``months`` is yyyymm, so this counts the months since January 2000.
    first = F.add_months(F.lit(dt.date(2000, 1, 1)), (months - years * 88 - 24001).cast("int"))
    candidate = F.date_add(first, (day - 1).cast("int"))
    # Eight characters and no sign: 10000000..99999999, so the year is 1000+.
    valid = x.between(10000101, 99991231) & (day >= 1) & (F.month(candidate) == months % 100)
    return F.when(valid, candidate)


def to_calendar_date(c: Column | str) -> Column:
    """Drop the time of day."""
    return _col(c).cast("date")


def null_future_date(c: Column | str, as_of: dt.datetime | dt.date) -> Column:
    """NULL for dates after the day of ``as_of``; that day itself is kept."""
    day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    value = _col(c)
    return F.when(value <= F.lit(day), value)


def repair_amount(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Sales amount: quantity * |price| when the amount is NULL, not positive or
    inconsistent with them (a comparison with NULL is not true); else the amount.
    An amount beyond the integer range is NULL."""
    s, q, p = _col(amount), _col(qty).cast("long"), _col(price).cast("long")
    expected = q * F.abs(p)
    bad = s.isNull() | (s <= 0) | (s != expected)
    return F.when(bad, expected).otherwise(s).try_cast("int")


def repair_price(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Unit price: raw amount / quantity truncated toward zero when the price is
    NULL or not positive (NULL when the quantity is 0 or NULL); else the price."""
    s, q, p = _col(amount), _col(qty), _col(price)
    derived = int_div(s, F.nullif(q, F.lit(0)))
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p).cast("int")


def prefer_source(primary: Column | str, fallback: Column | str, missing: str = MISSING) -> Column:
    """The primary value unless it is ``missing`` or NULL; then the fallback;
    then ``missing``."""
    p = _col(primary)
    return F.when(p.isNotNull() & (p != F.lit(missing)), p).otherwise(
        F.coalesce(_col(fallback), F.lit(missing))
    )
