"""Data quality checks. Each check returns the violating rows, so an empty result means it passed."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    inline_outer,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from waveloom.functions.columns import cell
from waveloom.operators.staging import parse_measure, stage_attributes, wave_row_counts
from waveloom.sources.small_tables import create_dataframe
from waveloom.spec import STANDARD_SPEC, SurveySpec


def format_key(key: Sequence[str]) -> Column:
    """Format a key for display by joining its columns with `|`. Nulls become empty strings."""
    return concat_ws(
        "|", *(coalesce(col(name).cast("string"), lit("")) for name in key)
    )


def _collect_violations(checks: Sequence[tuple[Column, Column]]) -> Column:
    """Return an array of the violations whose predicate is true, short-circuiting to null if there are none."""
    violations = array_compact(
        array(*(when(predicate, violation) for predicate, violation in checks))
    )
    return when(
        reduce(Column.__or__, (predicate for predicate, _ in checks), lit(False)),
        violations,
    )


def check_unique(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return `key_value, occurrences` for each duplicate key. Nulls are treated as equal."""
    duplicates = (
        df.groupBy(*key)
        .agg(count("*").alias("occurrences"))
        .where(col("occurrences") > 1)
    )
    return duplicates.select(format_key(key).alias("key_value"), "occurrences")


def check_conditions(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return each row once per named `condition` that it fails. A condition that evaluates to null passes."""
    checks = [(~condition, lit(name)) for name, condition in conditions.items()]
    # Filter first so that predicate pushdown can skip data whose statistics rule out a violation.
    invalid_rows = df.where(
        reduce(Column.__or__, (predicate for predicate, _ in checks), lit(False))
    )
    return invalid_rows.withColumn(
        "condition", explode(_collect_violations(checks).cast("array<string>"))
    )


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in `columns`, identifying the column in `column_name`."""
    conditions = {name: col(name).isNotNull() for name in columns}
    return check_conditions(df, conditions).withColumnRenamed(
        "condition", "column_name"
    )


def invalid_codes(spec: SurveySpec) -> Column:
    """Return an array of `column_name, bad_value` for a staged row's disallowed codes, or null if there are none."""
    return _collect_violations(
        [
            (
                ~col(code.name).isin(*code.allowed),
                struct(
                    lit(code.name).alias("column_name"),
                    col(code.name).alias("bad_value"),
                ),
            )
            for code in spec.codes
            if code.allowed
        ]
    ).cast("array<struct<column_name: string, bad_value: string>>")


def invalid_measures(raw: DataFrame, spec: SurveySpec) -> Column:
    """Return an array of `column_name, raw_value` for a raw row's unparseable measures, or null if there are none."""
    measure_values = [(measure, cell(raw, measure.source)) for measure in spec.measures]
    return _collect_violations(
        [
            (
                raw_value.isNotNull() & parse_measure(raw_value, measure).isNull(),
                struct(
                    lit(measure.source).alias("column_name"),
                    raw_value.alias("raw_value"),
                ),
            )
            for measure, raw_value in measure_values
        ]
    ).cast("array<struct<column_name: string, raw_value: string>>")


def check_code_domains(
    staged: DataFrame, spec: SurveySpec = STANDARD_SPEC
) -> DataFrame:
    """Return demographic codes outside their allowed values. Codes are compared as strings, and nulls pass."""
    return staged.select("survey_response_id", "wave_name", inline(invalid_codes(spec)))


def check_measure_casts(raw: DataFrame, spec: SurveySpec = STANDARD_SPEC) -> DataFrame:
    """Return the measure values that staging casts to null and that would fail a strict build."""
    invalid_rows = raw.where(invalid_measures(raw, spec).isNotNull())
    staged = stage_attributes(
        invalid_rows, spec, [invalid_measures(raw, spec).alias("findings")]
    )
    return staged.select("survey_response_id", "wave_name", inline_outer("findings"))


def check_attribute_labels(
    attribute_codes: DataFrame, allowed_labels: DataFrame
) -> DataFrame:
    """Return lookup rows whose label does not exactly match an allowed one. Attributes with no allowlist pass."""
    restricted_codes = attribute_codes.join(
        allowed_labels, "attribute_name", "left_semi"
    )
    invalid_rows = restricted_codes.join(
        allowed_labels, ["attribute_name", "attribute_label"], "left_anti"
    )
    return invalid_rows.select(*attribute_codes.columns)


def expected_row_counts(delivery_notes: DataFrame) -> DataFrame:
    """Return `wave_name, expected_rows`, summed over each wave's delivery notes."""
    return delivery_notes.groupBy("wave_name").agg(
        F.sum("expected_rows").alias("expected_rows")
    )


def check_wave_counts(raw: DataFrame, delivery_notes: DataFrame) -> DataFrame:
    """Return waves in the delivery notes whose row count is not as expected. A missing wave counts as zero rows."""
    return (
        expected_row_counts(delivery_notes)
        .join(wave_row_counts(raw), "wave_name", "left")
        .select(
            "wave_name",
            "expected_rows",
            zeroifnull("row_count").alias("actual_row_count"),
        )
        .where(col("expected_rows") != col("actual_row_count"))
    )


def check_columns(catalog: DataFrame, expected: Collection[str]) -> DataFrame:
    """Return expected columns missing from every table in the catalog, and any unexpected columns."""
    expected_df = create_dataframe(
        catalog.sparkSession,
        ((name, True) for name in expected),
        "column_name string, listed boolean",
    )
    actual_df = catalog.select("column_name", lit(True).alias("present")).distinct()
    is_unexpected = isnull("listed") & (col("column_name") != "wave_name")
    discrepancy = when(isnull("present"), "MISSING_IN_TABLE").when(
        is_unexpected, "UNEXPECTED_IN_TABLE"
    )
    return (
        expected_df.join(actual_df, "column_name", "full")
        .select("column_name", discrepancy.alias("discrepancy_type"))
        .where(col("discrepancy_type").isNotNull())
    )


def compare_row_counts(stage_counts: Sequence[DataFrame], key: str) -> DataFrame:
    """Join per-stage row counts on `key`, filling missing counts with zero. `preserved` is true if all are equal."""
    counts = reduce(
        lambda left, right: left.join(right, key, "full"), stage_counts
    ).fillna(0)
    count_columns = counts.drop(key).columns
    return counts.withColumn(
        "preserved", least(*count_columns) == greatest(*count_columns)
    )
