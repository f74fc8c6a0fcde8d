"""String helpers for formatting labels and normalizing lookup keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    format_string,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    when,
)

from kerbline.functions import ColumnOrName, as_column

# Missing-value marker used in the manually maintained lookup tables.
NOT_AVAILABLE = "N/A"


def null_if_not_available(text: ColumnOrName) -> Column:
    """Replace ``N/A`` with null. All other values, including ``Unknown``, are preserved."""
    return nullif(as_column(text), lit(NOT_AVAILABLE))


def format_route(pickup_zone_id: ColumnOrName, dropoff_zone_id: ColumnOrName) -> Column:
    """Format a pair of zone ids as a route label, e.g. ``12 - 7``."""
    return concat_ws(
        " - ",
        as_column(pickup_zone_id).cast("string"),
        as_column(dropoff_zone_id).cast("string"),
    )


def format_path(node_ids: ColumnOrName) -> Column:
    """Format an array of node ids as a path, e.g. ``4-9-2``."""
    return array_join(as_column(node_ids).cast("array<string>"), "-")


def format_amount(amount: ColumnOrName) -> Column:
    """Format an amount with two decimals, normalizing ``-0.00`` to ``0.00``."""
    return regexp_replace(format_string("%.2f", amount), r"\A-(?=0\.00\z)", "")


def normalize_place_name(name: ColumnOrName, suffix: str) -> Column:
    """Lowercase and trim a place name, then strip one trailing ``suffix`` if present."""
    lower_suffix = suffix.lower()
    normalized = trim(lower(name))
    without_suffix = left(normalized, length(normalized) - len(lower_suffix))
    return when(normalized.endswith(lower_suffix), without_suffix).otherwise(normalized)
