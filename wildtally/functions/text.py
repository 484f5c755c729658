"""Cleaning of scientific names and other free text.

Raw names can contain parenthesised qualifiers, as in ``Aus (Bus) cus``. The reports remove them in three slightly
different ways, and published figures depend on which is used, so all three are kept.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from wildtally.functions.columns import ColumnOrName, as_column

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace, including the tabs and no-break spaces that ``F.trim`` leaves."""
    return btrim(text, lit(WHITE_SPACE))


def _replace_brackets(name: ColumnOrName, pattern: str, replacement: str) -> Column:
    name = as_column(name)
    # Few names contain parentheses, and a substring check is much cheaper than a regex match.
    return trim(
        when(name.contains("("), regexp_replace(name, pattern, replacement)).otherwise(
            name
        )
    )


def delete_qualifiers(name: ColumnOrName) -> Column:
    """Remove each parenthesised qualifier and any preceding whitespace: ``Aus(B)cus`` becomes ``Auscus``."""
    return _replace_brackets(name, r"(?U)\s*\([^)]*\)", "")


def blank_qualifiers(name: ColumnOrName) -> Column:
    """Replace each non-empty parenthesised qualifier with one space: ``Aus(B)cus`` becomes ``Aus cus``."""
    return _replace_brackets(name, r"(?U)\s*\([^)]+\)\s*", " ")


def clean_name(name: ColumnOrName) -> Column:
    """Normalise a name by removing qualifiers and collapsing whitespace to single spaces."""
    return regexp_replace(delete_qualifiers(name), r"(?U)\s+", " ")


def observer_names(recorded_by: ColumnOrName) -> Column:
    """Split a pipe-delimited list of observers into distinct, lowercase names."""
    names = transform(split(recorded_by, r"\|"), lambda name: lower(trim(name)))
    return array_distinct(array_remove(names, ""))


def words(text: ColumnOrName) -> Column:
    """Extract the distinct, lowercased words of three or more letters from ``text``."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"\p{L}{3,}"), 0))
