"""Column expressions that convert an export's header line into unique, valid column names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    transform,
    when,
)

from waveloom.functions.text import unicode_trim

_LETTER_OR_DIGIT = r"\p{L}\p{Nd}"


def clean_header_line(header_line: Column | str) -> Column:
    """Strip the byte-order mark and trailing carriage return from a header line."""
    return regexp_replace(header_line, r"\A\ufeff|\r\z", "")


def normalise_names(raw_names: Column | str) -> Column:
    """Trim and lowercase names. A name with no letter or digit becomes `column_<position>`."""

    def normalise_name(name: Column, index: Column) -> Column:
        placeholder = concat(lit("column_"), (index + 1).cast("string"))
        return when(
            name.rlike(f"[{_LETTER_OR_DIGIT}]"), lower(unicode_trim(name))
        ).otherwise(placeholder)

    return transform(raw_names, normalise_name)


def sanitise_names(names: Column | str) -> Column:
    """Replace non-alphanumeric characters with `_`, and prepend `_` to names that start with a digit."""

    def sanitise_name(name: Column) -> Column:
        cleaned = regexp_replace(name, f"[^{_LETTER_OR_DIGIT}_]", "_")
        return regexp_replace(cleaned, r"\A(?=\p{Nd})", "_")

    return transform(names, sanitise_name)


def deduplicate_names(names: Column) -> Column:
    """Make names unique from left to right, giving each duplicate the smallest unused suffix `_1`, `_2`, ..."""

    def append_unique(acc: Column, name: Column) -> Column:
        suffixes = sequence(lit(1), size(acc))
        unused_names = array_except(
            transform(suffixes, lambda n: concat_ws("_", name, n)), acc
        )
        return array_append(
            acc, when(array_contains(acc, name), unused_names[0]).otherwise(name)
        )

    has_duplicates = size(array_distinct(names)) < size(names)
    return when(
        has_duplicates, aggregate(names, array().cast("array<string>"), append_unique)
    ).otherwise(names)
