"""Column expressions that parse export file names and wave table names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_substr,
    replace,
    rlike,
    substring_index,
)

# A wave export is named src_<provider>_wave_<N>.csv. The glob is a coarse filter for file listings.
EXPORT_GLOB = "src_*_wave_*.csv"
_EXPORT_PATH_PATTERN = r"(?:\A|/)(src_[a-z]+_wave_[0-9]{1,9})\.csv\z"


def wave_name(table_name: Column | str) -> Column:
    """Derive the wave name from a table name's suffix (`wave_12` gives `wave 12`), or return null."""
    suffix = regexp_substr(table_name, lit(r"wave_[0-9]+\z"))
    return replace(suffix, lit("_"), lit(" "))


def wave_number(name: Column | str) -> Column:
    """Extract the trailing number from a wave or table name, so that wave 10 sorts after wave 9."""
    return regexp_extract(name, r"[ _]([0-9]+)\z", 1).try_cast("bigint")


def extract_table_number(table_name: Column | str) -> Column:
    """Extract the number from a table name's `_<N>` suffix, or return null."""
    return regexp_extract(table_name, r"_([0-9]+)\z", 1).try_cast("bigint")


def is_export(file_path: Column | str) -> Column:
    """Check whether a delivered file is a wave export."""
    return rlike(file_path, lit(_EXPORT_PATH_PATTERN))


def extract_table_name(file_path: Column | str) -> Column:
    """Extract an export's target table name, which is its file name without `.csv`."""
    return regexp_extract(file_path, _EXPORT_PATH_PATTERN, 1)


def extract_wave_number(file_path: Column | str) -> Column:
    """Extract the wave number from an export's file name."""
    return extract_table_number(extract_table_name(file_path))


def extract_file_name(file_path: Column | str) -> Column:
    """Extract the last component of a path."""
    return substring_index(file_path, "/", -1)
