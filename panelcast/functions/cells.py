"""Parse numbers from manually entered cells."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, replace, when

from panelcast.functions.numbers import finite_or_null

# The code points that have Unicode's White_Space property.
WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, WHITESPACE_CODE_POINTS))

# A cast alone would also accept "1d", "0x1p3", "nan" and "inf".
DECIMAL_NUMBER = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"

# Source data conventions for digit grouping and for withheld counts.
THOUSANDS_SEPARATOR = ","
WITHHELD_MARKER = ".."

PARSE_OUTCOMES = ("number", "blank", "withheld", "junk")


def strip(text: Column) -> Column:
    """Strip surrounding whitespace, including the tabs and no-break spaces that ``trim`` keeps."""
    return btrim(text, lit(WHITESPACE))


def clean_cell(cell: Column) -> Column:
    """Strip whitespace, then remove thousands separators, then remove withheld markers."""
    return replace(replace(strip(cell), lit(THOUSANDS_SEPARATOR)), lit(WITHHELD_MARKER))


def typed_number(cell: Column) -> Column:
    """Parse a cell after full cleaning, so ``" 1,234"`` is 1234. Return null if not numeric."""
    return _parse_number(cell, clean_cell(cell))


def plain_number(cell: Column) -> Column:
    """Parse a cell after stripping whitespace only, so ``"1,234"`` is null."""
    return _parse_number(cell, strip(cell))


def get_number_parser(clean_text: bool) -> Callable[[Column], Column]:
    return typed_number if clean_text else plain_number


def outcome(cell: Column, number: Column) -> Column:
    """Classify a cell as one of ``PARSE_OUTCOMES``, given its ``typed_number`` result."""
    return (
        when(number.isNotNull(), "number")
        .when(cell.isNull() | (strip(cell) == ""), "blank")
        .when(clean_cell(cell) == "", "withheld")
        .otherwise("junk")
    )


def _parse_number(cell: Column, cleaned: Column) -> Column:
    """Parse ``cleaned`` as a finite decimal. Most cells are already numeric and skip cleaning."""
    text = when(cell.rlike(DECIMAL_NUMBER), cell).when(
        cleaned.rlike(DECIMAL_NUMBER), cleaned
    )
    # Adding zero normalises -0.0 to 0.0.
    return finite_or_null(text.cast("double")) + 0.0
