"""Column expressions shared by the operators (all JVM-side built-ins)."""

from gridstack.functions.columns import (
    country_of_zone,
    day_index,
    import_date,
    logical_date,
    nan_to_null,
    normalize_label,
    snake,
    utc_date,
    utc_midnight,
)

__all__ = [
    "country_of_zone",
    "day_index",
    "import_date",
    "logical_date",
    "nan_to_null",
    "normalize_label",
    "snake",
    "utc_date",
    "utc_midnight",
]
