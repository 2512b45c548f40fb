"""Reusable column expressions.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_label(c) -> Column:
    """Trim, collapse inner white space to one space and lower-case a label."""
    c = _col(c)
    # Most labels have single spaces alone and need no regular expression.
    odd = reduce(or_, (c.contains(space) for space in ("  ", "\t", "\n", "\v", "\f", "\r")))
    return F.lower(F.trim(F.when(odd, F.regexp_replace(c, r"\s+", " ")).otherwise(c)))


def snake(c) -> Column:
    """Lower-case, turn every run of characters outside a-z/0-9 into one
    underscore and strip leading and trailing underscores."""
    s = F.regexp_replace(F.lower(_col(c)), "[^a-z0-9]+", "_")
    return F.regexp_replace(s, "^_+|_+$", "")


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so that max() and not-null checks ignore it."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def logical_date(year="year", month="month", day="day") -> Column:
    """The landing unit's logical date from its path parts."""
    return F.make_date(_col(year), _col(month), _col(day))


def import_date(year="year", month="month", day="day") -> Column:
    """Zoneless midnight of the logical date (the source views' import_date)."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(_col(year), _col(month), _col(day), zero, zero, zero)


def utc_midnight(date_col) -> Column:
    """Midnight UTC of a date, as an instant (session time zone is UTC)."""
    return F.to_timestamp(_col(date_col))


def utc_date(ts="ts") -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(_col(ts))


def day_index(ts="ts") -> Column:
    """Whole days since 1970-01-01 of an instant's UTC date."""
    return F.datediff(F.to_date(_col(ts)), F.lit("1970-01-01").cast("date"))


def country_of_zone(zone="country_code") -> Column:
    """Country prefix of a zone code: text before the first underscore."""
    return F.substring_index(_col(zone), "_", 1)
