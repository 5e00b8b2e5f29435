"""Column expressions for parsing and writing the providers' CSV dialect.

A field that starts with a quote is quoted up to its closing quote, and a doubled quote inside is
an escaped quote. Text after the closing quote is appended to the field. All other quotes and all
backslashes are literal. Spark's CSV reader treats stray quotes differently and silently drops
extra fields, so it cannot report what was repaired.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    concat,
    exists,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    repeat,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,]*+'
_NEXT_FIELD_PATTERN = rf"\G,({_FIELD_PATTERN})"
_NEXT_SEGMENT_PATTERN = rf"\G,([!#-~]*(?![^,])|{_FIELD_PATTERN})"
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*+)'
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:[^"]++|(?<=[^,])"|"{_QUOTED_CONTENT_PATTERN}")*+"'


def unquote(field: Column) -> Column:
    """Remove a raw field's enclosing quotes and unescape its doubled quotes."""
    content = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
    return when(field.startswith('"'), concat(content, suffix)).otherwise(field)


def split_fields(text: Column) -> Column:
    """Split a record into unquoted fields. Empty text has no fields; an unclosed quote extends to the end."""
    raw_fields = regexp_extract_all(concat(lit(","), text), lit(_NEXT_FIELD_PATTERN), 1)
    return (
        when(text.contains('"'), transform(raw_fields, unquote))
        .when(text == "", array())
        .otherwise(split(text, ","))
    )


def split_segments(text: Column) -> Column:
    """Split a raw record only around fields containing quotes, spaces, control or non-ASCII characters.

    Each segment is either one such field or a comma-separated run of plain fields. A record with hundreds
    of codes has only a few segments, so processing per segment is much cheaper than processing per field.
    """
    return regexp_extract_all(concat(lit(","), text), lit(_NEXT_SEGMENT_PATTERN), 1)


def is_single_field(segment: Column) -> Column:
    """Check whether a segment is a single field containing a quote, a space or another special character."""
    return segment.rlike("[^!#-~]")


def quote_field(cell: Column) -> Column:
    """Format a cell as a CSV field, quoting it only if needed. The cell must not contain line breaks."""
    escaped = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
    return when(cell.contains('"') | cell.contains(","), escaped).otherwise(cell)


def ends_in_quotes(text: Column) -> Column:
    """Check whether text ends inside a quoted field. The text must begin at the start of a field."""
    return text.contains('"') & text.rlike(_ENDS_IN_QUOTES_PATTERN)


def reopen_quoted_field(line: Column) -> Column:
    """Prepend a quote to a line that continues a quoted field, so that it can be split independently."""
    return concat(lit('"'), line)


def has_oversized_field(text: Column, max_chars: int) -> Column:
    """Check whether a record has a field longer than `max_chars` characters. Only long records are split."""
    exceeds_limit = exists(split_fields(text), lambda field: length(field) > max_chars)
    return (octet_length(text) > max_chars) & exceeds_limit


def count_fields(line: Column) -> Column:
    """Count the fields in a line, assuming every comma is a delimiter."""
    return octet_length(line) - octet_length(replace(line, lit(","), lit(""))) + 1


def take_fields(
    line: Column, field_count: Column, field_ranges: Column | str
) -> Column:
    """Select ranges of fields from a line, assuming every comma is a delimiter. Fields past the end are empty.

    Each struct in `field_ranges` selects `length` consecutive fields, ending at position `last`.
    """

    def extract_range(field_range: Column) -> Column:
        padded = concat(line, repeat(lit(","), field_range["last"] - field_count))
        prefix = call_function("substring_index", padded, lit(","), field_range["last"])
        return call_function(
            "substring_index", prefix, lit(","), -field_range["length"]
        )

    return array_join(transform(field_ranges, extract_range), ",")
