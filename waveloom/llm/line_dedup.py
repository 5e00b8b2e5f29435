"""Deduplicate repeated runs of lines using a suffix array over line ids.

The corpus is read in `doc_id` order as sequences of lines. A unique line cannot be part of a repeat, so it
terminates a sequence, and only repeated lines are suffix-sorted. The longest common prefix (LCP) intervals
give the longest run starting at each line that also occurs earlier; the maximal runs are removed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    greatest,
    isnull,
    lag,
    length,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from waveloom.functions.columns import bind_once
from waveloom.llm.batches import document_key, text_column
from waveloom.llm.copies import SALTED_JOIN_KEYS, prepare_salted_join
from waveloom.llm.ordering import with_exclusive_prefix_sums
from waveloom.llm.suffix_array import longest_earlier_matches, suffix_array, with_rank
from waveloom.sources.folders import materialise


def remove_repeated_runs(
    docs: DataFrame, min_lines: int | None = None, min_chars: int | None = None
) -> DataFrame:
    """Remove from `text` every maximal run of lines that also starts at an earlier position in the corpus.

    By default, runs of any length are removed. If `min_lines` or `min_chars` is set, a run must meet at
    least one of the thresholds. The earlier occurrence may be in the same text, and the first occurrence
    of a line is always kept. Lines are split on line feeds and compared exactly, using a 128-bit hash.
    Blank lines are not compared and are removed only when inside a run. `removed_runs` lists the removed
    ranges as zero-based line numbers.

    All rows and other columns are preserved; an existing `removed_runs` column is overwritten. A fully
    duplicated text becomes empty; null and empty texts are unchanged. Null ids sort last, texts that share
    an id are ordered deterministically, and rows with the same id and text count as one document and get
    the same result. Empty input gives empty output. A long text only adds prefix-doubling rounds, and
    only for its own lines.
    """
    deduplicated = _apply_run_removals(docs.drop("removed_runs"), min_lines, min_chars)
    return deduplicated.select(
        "row.*", coalesce("removed_runs", array()).alias("removed_runs")
    )


def drop_repeated_runs(
    docs: DataFrame, min_lines: int | None = None, min_chars: int | None = None
) -> DataFrame:
    """Like `remove_repeated_runs`, but keep the input schema and drop rows that the removal leaves blank."""
    deduplicated = _apply_run_removals(docs, min_lines, min_chars)
    return deduplicated.where(
        isnull("removed_runs") | _has_word(col("row.text"))
    ).select("row.*")


def find_repeated_runs(
    docs: DataFrame, min_lines: int | None = None, min_chars: int | None = None
) -> DataFrame:
    """Return the runs that `remove_repeated_runs` would remove.

    The output columns are `document`, `first_line`, `last_line`, `n_lines` and `n_chars`. Runs duplicated
    from different locations may overlap, but no run is contained in another.
    """
    return _find_maximal_runs(_build_line_sequences(docs), min_lines, min_chars)


def _find_maximal_runs(
    sequences: DataFrame, min_lines: int | None, min_chars: int | None
) -> DataFrame:
    lines = _find_repeated_lines(sequences)
    matches = longest_earlier_matches(suffix_array(lines), lines.count()).where(
        "length > 0"
    )
    maximal_runs = matches.groupBy(expr("position + length - 1 AS last")).agg(
        F.min("position").alias("position")
    )
    starts = lines.selectExpr(
        "position",
        "document",
        "line_no AS first_line",
        "chars_so_far - chars AS chars_before",
    )
    ends = lines.selectExpr("position AS last", "line_no AS last_line", "chars_so_far")
    thresholds = {"n_lines": min_lines, "n_chars": min_chars}
    predicates = [
        f"{column} >= {minimum}"
        for column, minimum in thresholds.items()
        if minimum is not None
    ]
    return (
        maximal_runs.join(ends, "last")
        .join(starts, "position")
        .selectExpr(
            "document",
            "first_line",
            "last_line",
            "last - position + 1 AS n_lines",
            "chars_so_far - chars_before AS n_chars",
        )
        .where(" OR ".join(predicates) or "true")
    )


def _has_word(text: Column) -> Column:
    return text.rlike(r"[^\x20\x09-\x0D]")


def _collect_removed_runs(runs: DataFrame) -> DataFrame:
    """Aggregate runs into a `removed_runs` array per affected `document`, trimming any overlaps."""
    doc_window = Window.partitionBy("document").orderBy("first_line")
    first_line = greatest("first_line", lag("last_line").over(doc_window) + 1)
    runs = runs.withColumn("first_line", first_line)
    sorted_runs = array_sort(collect_list(struct("first_line", "last_line"))).alias(
        "removed_runs"
    )
    return materialise(runs.groupBy("document").agg(sorted_runs), "edits")


def _apply_run_removals(
    docs: DataFrame, min_lines: int | None, min_chars: int | None
) -> DataFrame:
    """Return each input row as a `row` struct with deduplicated text, plus `removed_runs` (null if none)."""
    sequences = _build_line_sequences(docs)
    edits = _collect_removed_runs(_find_maximal_runs(sequences, min_lines, min_chars))
    rows, edits = prepare_salted_join(docs, document_key(), edits, copies=sequences)
    runs = col("removed_runs")
    removed_line_nos = flatten(
        transform(runs, lambda run: sequence(run.first_line, run.last_line))
    )

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), removed_line_nos
        )
        return array_join(
            transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    text = when(runs.isNull(), col("row.text")).otherwise(
        bind_once(split("row.text", "\n"), rebuild_text)
    )
    return rows.join(edits, SALTED_JOIN_KEYS, "left").select(
        col("row").withField("text", text).alias("row"), runs
    )


def _build_line_sequences(docs: DataFrame) -> DataFrame:
    """Return each `document`'s row count (`copies`), line hashes (`lines`) and global offset (`lines_before`)."""

    def hash_line(line: Column, line_no: Column) -> Column:
        hash_parts = xxhash64(line).alias("high"), xxhash64(lit(1), line).alias("low")
        return when(
            _has_word(line),
            struct(line_no.alias("line_no"), length(line).alias("chars"), *hash_parts),
        )

    line_hashes = array_compact(transform(split(text_column(), "\n"), hash_line))
    hashed_docs = docs.select(
        document_key().alias("document"), line_hashes.alias("lines")
    )
    sequences = hashed_docs.groupBy("document", "lines").agg(count("*").alias("copies"))
    return with_exclusive_prefix_sums(
        sequences, ["document"], lines_before=size("lines")
    )


def _find_repeated_lines(sequences: DataFrame) -> DataFrame:
    """Return lines that occur more than once, with their id (`rank`) and contiguous range `[start, end)`."""
    exploded = sequences.select(
        "document", "lines_before", posexplode("lines").alias("index", "line")
    )
    lines = exploded.selectExpr(
        "document", "lines_before + index AS position", "line.*"
    )
    running_window = (
        Window.partitionBy("document")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    island_window = Window.partitionBy("document", "stretch")
    repeated_lines = (
        with_rank(lines, ["high", "low"], min_count=2)
        .withColumn("stretch", col("position") - row_number().over(running_window))
        .withColumn("chars_so_far", F.sum("chars").over(running_window))
        .withColumns(
            {
                "start": F.min("position").over(island_window),
                "end": F.max("position").over(island_window) + 1,
            }
        )
    )
    return materialise(repeated_lines.drop("stretch"), "repeated-lines")
