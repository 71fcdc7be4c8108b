"""Parse CSV text whose schema is only known from its header.

Spark's CSV reader and ``from_csv`` need one schema for all files, but every sheet has its own
county columns. Quotes are special only at the start of a field, and backslashes are not escapes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
QUOTED_TEXT = '(?:[^"]++|"")*+'
QUOTED_FIELD = f'"{QUOTED_TEXT}"'
FIELD = rf"(?:{QUOTED_FIELD})?+(?:[^,\r\n]++|\r(?!\n))*+"
LINE = rf'(?:[^"\r\n]++|(?<![^,\n]){QUOTED_FIELD}|"|\r(?!\n))++'


def split_lines(text: Column) -> Column:
    """Split text into non-empty lines on LF or CRLF outside quotes."""
    return regexp_extract_all(text, lit(LINE), 0)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({FIELD}),"), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def field_count(line: Column) -> Column:
    return array_size(split_fields(line))


def split_field_chunks(line: Column, chunk_size: int) -> Column:
    """Split a line into its first field followed by chunks of up to ``chunk_size`` fields.

    Every element ends with a comma.
    """
    chunk_pattern = rf"\A{FIELD},|(?:{FIELD},){{1,{chunk_size}}}+"
    return regexp_extract_all(concat(line, lit(",")), lit(chunk_pattern), 0)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text ends inside a quoted field. It must start a line and contain no LF."""
    terminated_field = rf'(?:{QUOTED_FIELD}|(?!"))[^,]*+,'
    return text.contains('"') & text.rlike(
        rf'\A(?:{terminated_field})*+"{QUOTED_TEXT}\z'
    )


def has_unpaired_quote(text: Column) -> Column:
    """Check whether text contains an unescaped quote that would close an already open field."""
    return text.contains('"') & ~text.rlike(rf"\A{QUOTED_TEXT}\z")


def unquote(field: Column) -> Column:
    content = regexp_extract(field, rf'\A"({QUOTED_TEXT})"', 1)
    suffix = regexp_replace(field, rf"\A{QUOTED_FIELD}", "")
    unquoted = concat(replace(content, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)


def first_field(line: Column) -> Column:
    return unquote(regexp_extract(line, rf"\A{FIELD}", 0))


def quote_if_needed(text: Column) -> Column:
    """Quote text only if it contains a comma, a quote or a line break."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)
