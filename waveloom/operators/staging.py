"""Clean, cast, key and label raw interviews without dropping or shuffling rows.

`raw_df` is a batch or streaming DataFrame of interviews that identifies each row's wave in `table_name`
or `wave_name`. Missing columns are treated as null.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    raise_error,
    when,
)

from waveloom.functions.columns import cell, string_columns_sql, quoted, select_exprs
from waveloom.functions.keys import hash_key, respondent_key
from waveloom.functions.text import (
    blank_to_null,
    blank_to_null_sql,
    to_decimal,
    to_integer,
    unicode_trim,
)
from waveloom.functions.waves import wave_name
from waveloom.sources.small_tables import broadcast_if_small
from waveloom.spec import STANDARD_SPEC, MeasureColumn, SurveySpec

LOAD_COLUMNS = ("table_name", "wave_name", "loaded_at")


def survey_columns(raw_df: DataFrame) -> list[str]:
    """Return the names of the provider's columns, excluding load metadata columns."""
    return [name for name in raw_df.columns if name not in LOAD_COLUMNS]


def wave_name_column(raw_df: DataFrame) -> Column:
    """Return the `wave_name` column, derived from `table_name` when that is present."""
    return (
        wave_name("table_name") if "table_name" in raw_df.columns else col("wave_name")
    ).alias("wave_name")


def filter_by_waves(raw_df: DataFrame, waves: Collection[str]) -> DataFrame:
    """Filter raw rows to the given waves, using a predicate that Spark can push down to the scan."""
    filtered_df = raw_df.where(wave_name_column(raw_df).isin(*waves))
    if "table_name" not in raw_df.columns:
        return filtered_df
    suffix_predicates = (
        col("table_name").endswith(wave.replace(" ", "_")) for wave in waves
    )
    return filtered_df.where(reduce(Column.__or__, suffix_predicates, lit(False)))


def wave_row_counts(raw_df: DataFrame) -> DataFrame:
    """Return `wave_name` and `row_count` for each non-empty wave. Wave names are parsed once per table."""
    table_counts = raw_df.groupBy(
        "table_name" if "table_name" in raw_df.columns else "wave_name"
    ).count()
    return table_counts.groupBy(wave_name_column(table_counts)).agg(
        F.sum("count").alias("row_count")
    )


def parse_measure(text: Column, measure: MeasureColumn, strict: bool = False) -> Column:
    """Parse a measure's text as a number. Invalid values become null, or fail the job if `strict` is set."""
    number = to_decimal(text) if measure.kind == "decimal" else to_integer(text)
    if not strict:
        return number
    error_message = concat(lit(f"cannot read {measure.source}: '"), text, lit("'"))
    return coalesce(number, when(text.isNotNull(), raise_error(error_message)))


def stage_attributes(
    raw_df: DataFrame,
    spec: SurveySpec = STANDARD_SPEC,
    keep: Sequence[Column | str] = (),
    strict: bool = False,
) -> DataFrame:
    """Select each interview's keys, measures and demographic codes, followed by the `keep` columns of `raw_df`."""
    source_id = unicode_trim(
        coalesce(*(cell(raw_df, name) for name in spec.id_columns))
    )
    measures = [
        parse_measure(cell(raw_df, measure.source), measure, strict).alias(measure.name)
        for measure in spec.measures
    ]
    codes = [
        (unicode_trim if code.keep_empty else blank_to_null)(
            cell(raw_df, code.source)
        ).alias(code.name)
        for code in spec.codes
    ]
    cleaned_df = raw_df.select(
        wave_name_column(raw_df),
        source_id.alias("src_response_id"),
        *measures,
        *codes,
        *keep,
    )
    return cleaned_df.select(
        respondent_key(), hash_key("wave_name").alias("survey_wave_id"), "*"
    )


def stage_interviews(
    raw_df: DataFrame,
    answer_cols: Sequence[str],
    spec: SurveySpec = STANDARD_SPEC,
    strict: bool = False,
) -> DataFrame:
    """Build the wide staging table: the attributes, then the trimmed answer columns with blanks set to null."""
    fields_sql = ", ".join(
        f"{sql} AS cell_{index}"
        for index, sql in enumerate(string_columns_sql(raw_df, answer_cols))
    )
    staged_df = stage_attributes(
        raw_df, spec, [expr(f"struct({fields_sql})").alias("answers")], strict
    )
    answer_exprs = (
        f"{blank_to_null_sql(f'answers.cell_{index}')} AS {quoted(name)}"
        for index, name in enumerate(answer_cols)
    )
    return select_exprs(
        staged_df, [*map(quoted, staged_df.columns[:-1]), *answer_exprs]
    )


def label_attributes(
    staged_df: DataFrame,
    wave_registry: DataFrame,
    attribute_codes: DataFrame,
    spec: SurveySpec = STANDARD_SPEC,
    attributes: Sequence[str] | None = None,
) -> DataFrame:
    """Add the provider-specific label for each demographic code, optionally limited to `attributes`.

    Rows with an unknown code or an unregistered wave are kept, with a null label.
    """
    providers_df = broadcast_if_small(
        wave_registry.select(col("name").alias("wave_name"), "provider")
    )
    # Including the attribute name in a single join key lets all the joins reuse one broadcast.
    key_cols = ["attribute_name", "provider", "attribute_code"]
    labels_df = broadcast_if_small(
        attribute_codes.dropna(subset=key_cols).select(
            array(*key_cols), "attribute_label"
        )
    )
    selected_codes = [
        code
        for code in spec.codes
        if code.label and (attributes is None or code.label in attributes)
    ]
    labelled_df = staged_df.join(providers_df, "wave_name", "left")
    for code in selected_codes:
        keyed_df = labelled_df.withColumn(
            "code_key", array(lit(code.label), "provider", code.name)
        )
        labelled_df = keyed_df.join(
            labels_df.toDF("code_key", code.label), "code_key", "left"
        )
    return labelled_df.select(
        *map(quoted, staged_df.columns), *(code.label for code in selected_codes)
    )
