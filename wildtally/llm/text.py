"""Text-processing column expressions shared by the operators that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    transform,
)

from wildtally.functions.columns import ColumnOrName, fill_null

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: ColumnOrName) -> Column:
    """Split ``text`` into words on ASCII whitespace. Null text gives an empty array."""
    return regexp_extract_all(fill_null(text, ""), lit(WORD), 0)


def to_valid_utf8(text: ColumnOrName) -> Column:
    """Make ``text`` safe to pass to Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(fill_null(text, ""))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def map_sliding_windows(
    items: Column, window_size: int, func: Callable[..., Column]
) -> Column:
    """Apply ``func(a, b, ...)`` to each sliding window of ``window_size`` items.

    ``items`` should be a materialised array column or come from ``bind``, to avoid re-evaluation.
    """
    starts = F.slice(items, 1, greatest(size(items) - window_size + 1, lit(0)))
    return transform(
        starts,
        lambda first, i: func(
            first, *(items[i + offset] for offset in range(1, window_size))
        ),
    )
