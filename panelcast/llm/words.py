"""Column expressions for word tokenisation. Null text is treated as an empty string."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    translate,
    when,
)

# A word is a run of characters other than ASCII whitespace.
WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    return regexp_extract_all(or_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return size(words(text)).cast("bigint")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. ASCII-only text uses ``lower``, which is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)
