"""Parse the lines of readable exports into records.

A record is `file_path, block, line_no, text`, positioned at its first line. `text` is null when the record
is skipped because a field exceeds the length limit. Lines that fall entirely beyond the header's width
are excluded from `text`; `surplus_fields` counts their fields, and `surplus_changes` counts how many of
those fields cleaning would modify.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_size,
    bool_and,
    btrim,
    col,
    collect_list,
    concat,
    element_at,
    greatest,
    isnull,
    left,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from waveloom.functions.fields import (
    has_oversized_field,
    reopen_quoted_field,
    split_fields,
)
from waveloom.functions.text import EXPORT_WHITE_SPACE, clean_cell
from waveloom.operators.delivery import BLOCK_KEY, Delivery, with_quote_transitions
from waveloom.operators.relational import (
    RunningTotal,
    with_blockwise_running_totals,
    with_running_totals,
)
from waveloom.spec import IngestRules


def read_records(delivery: Delivery, rules: IngestRules) -> DataFrame:
    """Read the records of every readable export, excluding the header."""
    if rules.records == "line":
        lines = delivery.numbered_lines().where(
            isnull("problem") & (col("line_no") > 1)
        )
        return _single_line_records(lines.withColumn("text", trimmed_line()), rules)
    lines = _lines_with_quote_state(delivery)
    single_lines = lines.where(
        ~col("starts_quoted") & ~col("ends_quoted") & (col("text") != "")
    )
    return _single_line_records(single_lines, rules).unionByName(
        _assemble_multiline_records(_locate_lines_in_records(lines), rules)
    )


def with_fields(records: DataFrame) -> DataFrame:
    """Add the unquoted `fields` and the `field_count`; both are null for a skipped record."""
    split_df = records.withColumn("fields", split_fields(col("text")))
    return split_df.withColumn(
        "field_count", array_size("fields") + col("surplus_fields")
    )


def continuation_lines(delivery: Delivery) -> DataFrame:
    """Return the lines that start inside a quoted field, with that field's `record_line_no` and `field_index`."""
    located_lines = _locate_lines_in_records(_lines_with_quote_state(delivery))
    return located_lines.where("starts_quoted").select(
        *BLOCK_KEY, "line_no", "record_line_no", "field_index"
    )


def trimmed_line() -> Column:
    """Return `line` trimmed of whitespace, ready for splitting in one-record-per-line mode."""
    return btrim("line", lit(EXPORT_WHITE_SPACE))


def _single_line_records(lines: DataFrame, rules: IngestRules) -> DataFrame:
    text = when(~has_oversized_field(col("text"), rules.max_field_chars), col("text"))
    zero = lit(0).cast("bigint")
    return lines.select(
        *BLOCK_KEY,
        "line_no",
        text.alias("text"),
        zero.alias("surplus_fields"),
        zero.alias("surplus_changes"),
    )


def _lines_with_quote_state(delivery: Delivery) -> DataFrame:
    """Return data lines with `starts_quoted`, `ends_quoted` and `text`, stripping each record's trailing CR."""
    lines = delivery.numbered_lines(by_block=True).where(
        isnull("problem") & (col("line_no") > 1)
    )
    quote_toggles = RunningTotal(col("settles"), col("opens").cast("int"))
    carried_toggles = when(col("flips_restarted"), 0).otherwise(col("flips_before"))
    ends_quoted = when(col("settles"), col("opens")).otherwise(
        col("starts_quoted") != col("opens")
    )
    line = col("line")
    ends_with_cr = ~col("ends_quoted") & line.endswith("\r")
    text = when(ends_with_cr, left(line, length(line) - 1)).otherwise(line)
    return (
        with_running_totals(
            with_quote_transitions(lines), BLOCK_KEY, "line_no", flips=quote_toggles
        )
        .withColumn("starts_quoted", (col("flips") + carried_toggles) % 2 == 1)
        .withColumn("ends_quoted", ends_quoted)
        .select(
            *BLOCK_KEY,
            "line_no",
            "width",
            "starts_quoted",
            "ends_quoted",
            text.alias("text"),
        )
    )


def _locate_lines_in_records(lines: DataFrame) -> DataFrame:
    """Compute the starting position of each line within its multiline record.

    The position is the record's first line number, the index of the open field and that field's length
    so far. All three are running totals, so an unclosed quote that spans the rest of a very large file
    is processed block by block and never collected into one task.
    """
    is_continuation = col("starts_quoted")
    fields = split_fields(
        when(is_continuation, reopen_quoted_field(col("text"))).otherwise(col("text"))
    )
    lengths_df = (
        lines.where(is_continuation | col("ends_quoted"))
        .withColumn(
            "text",
            when(col("ends_quoted"), concat("text", lit("\n"))).otherwise(col("text")),
        )
        .withColumn("lengths", transform(fields, lambda field: length(field)))
        .withColumn("commas", size("lengths") - 1)
    )
    located_lines = with_blockwise_running_totals(
        lengths_df,
        *BLOCK_KEY,
        "line_no",
        record_line_no=RunningTotal(
            ~is_continuation, when(is_continuation, 0).otherwise(col("line_no"))
        ),
        field_index=RunningTotal(~is_continuation, col("commas")),
        field_chars=RunningTotal(
            ~is_continuation | (col("commas") > 0), element_at("lengths", -1)
        ),
    )
    initial_values = {
        "record_line_no": col("line_no"),
        "field_index": 0,
        "field_chars": 0,
    }
    return located_lines.withColumns(
        {
            name: when(is_continuation, col(name)).otherwise(initial)
            for name, initial in initial_values.items()
        }
    )


def _assemble_multiline_records(
    located_lines: DataFrame, rules: IngestRules
) -> DataFrame:
    """Concatenate each record's lines. The header width and field length limit bound the data collected."""
    max_field_length = greatest(
        array_max("lengths"), col("field_chars") + col("lengths")[0]
    )
    within_limit = max_field_length <= rules.max_field_chars
    within_width = col("field_index") < col("width")
    new_fields = F.slice(
        split_fields(reopen_quoted_field(col("text"))), 2, col("commas")
    )
    changed_count = size(
        F.filter(
            new_fields, lambda field: clean_cell(field, rules.delete_commas) != field
        )
    )
    records = located_lines.groupBy("file_path", "record_line_no").agg(
        F.min("block").alias("block"),
        bool_and(within_limit).alias("fits"),
        sort_array(
            collect_list(when(within_limit & within_width, struct("line_no", "text")))
        ).alias("lines"),
        F.sum(when(within_width, 0).otherwise(col("commas"))).alias("surplus_fields"),
        F.sum(when(within_width, 0).otherwise(changed_count)).alias("surplus_changes"),
    )
    text = when(col("fits"), array_join("lines.text", ""))
    return records.select(
        *BLOCK_KEY,
        col("record_line_no").alias("line_no"),
        text.alias("text"),
        "surplus_fields",
        "surplus_changes",
    )
