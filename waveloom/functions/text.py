"""Trimming, cleaning and strict type conversion of text cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    when,
)

# Characters with the Unicode White_Space property. Spark's `trim` only removes the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# In exports, the four ASCII separator control characters also count as whitespace.
EXPORT_WHITE_SPACE = WHITE_SPACE + "\x1c\x1d\x1e\x1f"
EXPORT_WHITE_SPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"

_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"


def _is_single_visible_char(text: Column) -> Column:
    """Check for a single visible ASCII character. This fast path covers most cells and is much cheaper than trimming."""
    return (octet_length(text) == 1) & (text > " ")


def unicode_trim(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return when(_is_single_visible_char(text), text).otherwise(
        btrim(text, lit(WHITE_SPACE))
    )


def blank_to_null(text: Column) -> Column:
    """Trim whitespace and convert empty strings to null."""
    trimmed = btrim(text, lit(WHITE_SPACE))
    return when(_is_single_visible_char(text), text).when(trimmed != "", trimmed)


def blank_to_null_sql(text: str) -> str:
    """Build `blank_to_null` as SQL. Spark generates code for this per column, whereas array lambdas are interpreted."""
    trimmed = f"btrim({text}, '{WHITE_SPACE}')"
    return f"CASE WHEN octet_length({text}) = 1 AND {text} > ' ' THEN {text} WHEN {trimmed} != '' THEN {trimmed} END"


def clean_cell(cell: Column, delete_commas: bool = True) -> Column:
    """Optionally delete commas, then collapse consecutive whitespace into one space and trim."""
    if delete_commas:
        cell = replace(cell, lit(","), lit(""))
    return trim(regexp_replace(cell, f"[{EXPORT_WHITE_SPACE_CLASS}]+", " "))


def to_decimal(text: Column) -> Column:
    """Parse a finite decimal as a double, or return null. A plain cast would accept `NaN`, `1d` and `0x1p3`."""
    number = regexp_extract(unicode_trim(text), _DECIMAL_PATTERN, 0).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def to_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer, or return null."""
    return regexp_extract(unicode_trim(text), _INTEGER_PATTERN, 0).try_cast("bigint")


def scale_point(text: Column, n_points: int) -> Column:
    """Parse a cell as an integer if it exactly matches a code from 1 to `n_points` after trimming, or return null."""
    code = unicode_trim(text)
    return when(
        code.isin([str(point) for point in range(1, n_points + 1)]),
        code.try_cast("int"),
    )
