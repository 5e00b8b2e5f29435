"""Interleave sources at target weights using proportionate-fair (Pfair) scheduling in pure Spark SQL.

Block j (zero-based) of a source with weight w is released at slot floor(j / w) and is due before slot
ceil((j + 1) / w). Each slot is assigned the released block with the earliest deadline. No deadline is ever
missed, so after any t slots a source's block count differs from w * t by less than one.

Weights are stored as exact integers in a table with one row per source, and scheduling is distributed across
tasks, so there is no limit on the number of sources or the period length.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from waveloom.llm.batches import document_key
from waveloom.llm.copies import SALTED_JOIN_KEYS, prepare_salted_join
from waveloom.llm.deadlines import assign_edf_slots
from waveloom.llm.ordering import with_exclusive_prefix_sums
from waveloom.operators.relational import join_stored_groups
from waveloom.sources.folders import materialise
from waveloom.sources.small_tables import create_dataframe

# Maximum denominator used when approximating a float weight by the nearest fraction.
_FLOAT_WEIGHT_SCALE = 10**8

Weights = Mapping[str | None, float | Fraction]


def build_mix_schedule(
    docs: DataFrame, weights: Weights | None = None, block_docs: int = 4, seed: int = 0
) -> DataFrame:
    """Return each document's position in a weighted mix of the `source` values, without its text.

    Each source's documents are shuffled by `seed` and split into blocks of `block_docs`; the last block may
    be partial. Each row has its source's `weight`, its `block` with `release`, `deadline` and `slot`, and its
    own `position`. Deadline ties are broken by source name. The mix ends at the first slot whose source is
    exhausted: `selected` is true for documents before that slot and false for the rest.

    `weights` are relative, and floats must be round enough to convert to exact ratios. Null and unlisted
    sources share the weight of the `None` key, and weights of sources not in the data are ignored. The
    default is `compute_tempered_weights` rounded up to whole blocks, so no source is exhausted before every
    source has met its quota.

    Documents with no weight have null schedule columns and are not selected. Null ids and null, empty or
    long texts get no special handling. Rows with the same id, text and source are deduplicated to one row.
    Other columns are ignored, and empty input gives empty output.
    """
    return (
        _build_schedule(docs, weights, block_docs, seed)
        .select("document.doc_id", "*")
        .drop("document", "copies")
    )


def mix_sources(
    docs: DataFrame, weights: Weights | None = None, block_docs: int = 4, seed: int = 0
) -> DataFrame:
    """Return the rows selected by `build_mix_schedule`, unchanged and in schedule order. Duplicates are adjacent."""
    schedule = _build_schedule(docs, weights, block_docs, seed)
    keyed = schedule.select(
        struct("document", "source").alias("document"), "copies", "position", "selected"
    )
    keyed = materialise(keyed, "schedule")
    join_key = struct(document_key().alias("document"), _source_column())
    rows, positions = prepare_salted_join(
        docs,
        join_key,
        keyed.where("selected").select("document", "position"),
        copies=keyed,
    )
    return (
        rows.join(positions, SALTED_JOIN_KEYS)
        .orderBy("position", "salt")
        .select("row.*")
    )


def compute_tempered_weights(
    docs: DataFrame, exponent: float = 0.5
) -> dict[str | None, int]:
    """Return weights proportional to each source's size raised to `exponent`, capped at the source's size.

    Large sources are downsampled and small ones are used in full. Each weight is a row quota of at least one.
    This collects one row per source to the driver; mixing with the default weights keeps them in a table instead.
    """
    sizes = docs.groupBy(_source_column()).agg(count("*").alias("size"))
    return dict(sizes.select("source", _tempered_quota(sizes, exponent)).collect())


def _tempered_quota(sizes: DataFrame, exponent: float = 0.5) -> Column:
    """Return each source's tempered row quota. Collects the distinct sizes, fewer than sqrt(2 N) for N rows."""
    size_counts = sizes.groupBy("size").count().collect()
    scale = sum(size * n for size, n in size_counts) / (
        math.fsum(size**exponent * n for size, n in size_counts) or 1
    )
    return least("size", ceil(scale * F.pow("size", lit(exponent))))


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _stream(name: Column) -> Column:
    """Build a non-null stream key that sorts by name, with null names last."""
    return struct(
        name.isNull().alias("unnamed"), coalesce(name, lit("")).alias("name")
    ).alias("stream")


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor).cast("long"))


def _to_integer_weights(weights: list[float | Fraction]) -> list[int]:
    """Scale the weights to the smallest integers with the same ratios."""
    inexact = {
        weight
        for weight in weights
        if isinstance(weight, float) and not weight.is_integer()
    }
    shares = [
        (
            Fraction(w).limit_denominator(_FLOAT_WEIGHT_SCALE)
            if w in inexact
            else Fraction(w)
        )
        for w in weights
    ]
    if any(share < 0 for share in shares):
        raise ValueError("a weight is negative")
    total = sum(shares) or 1
    period = math.lcm(*((share / total).denominator for share in shares))
    if inexact and period > _FLOAT_WEIGHT_SCALE:
        raise ValueError(
            "these floats stand for no exact shares: give the weights as whole numbers or fractions"
        )
    return [int(share / total * period) for share in shares]


def _assign_streams(
    documents: DataFrame, weights: Weights | None, block_docs: int
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their `stream`, and each weighted stream's `size` and integer weight (`parts`)."""
    spark = documents.sparkSession
    size = count("*").alias("size")
    if weights is None:
        documents = documents.withColumn("stream", _stream(col("source")))
        sizes = documents.groupBy("stream").agg(size)
        return documents, sizes.withColumn(
            "parts",
            _integer_divide(_tempered_quota(sizes) + block_docs - 1, block_docs),
        )

    source_lookup = create_dataframe(
        spark, ((name, name) for name in weights), "source string, listed string"
    )
    documents = documents.join(broadcast(source_lookup), "source", "left")
    sizes = dict(documents.groupBy("listed").agg(size).collect())
    int_weights = _to_integer_weights([weights.get(name, 0) for name in sizes])
    stream = _stream(col("listed"))
    streams = create_dataframe(
        spark,
        zip(sizes, sizes.values(), int_weights),
        "listed string, size long, parts long",
    )
    return documents.withColumn("stream", stream), streams.select(
        stream, "size", "parts"
    ).where("parts > 0")


def _build_schedule(
    docs: DataFrame, weights: Weights | None, block_docs: int, seed: int
) -> DataFrame:
    keys = docs.select(document_key().alias("document"), _source_column())
    documents = materialise(
        keys.groupBy("document", "source").agg(count("*").alias("copies")), "documents"
    )
    documents, streams = _assign_streams(documents, weights, block_docs)
    streams = materialise(streams, "streams")
    period = streams.agg(F.sum("parts")).first()[0] or 1
    shuffle_order = [xxhash64("document", lit(seed)), "document", "source"]
    numbered = with_exclusive_prefix_sums(
        documents, shuffle_order, within=["stream"], number=lit(1)
    )
    numbered = numbered.withColumn("block", _integer_divide(col("number"), block_docs))

    # Also schedule a sentinel block past the end of each stream: the earliest sentinel ends the mix.
    block_keys = numbered.where(col("number") % block_docs == 0).select(
        "stream", "block"
    )
    data_blocks = join_stored_groups(block_keys, streams, ["stream"], "size").where(
        "parts > 0"
    )
    sentinels = streams.withColumn(
        "block", _integer_divide(col("size") + block_docs - 1, block_docs)
    )
    block = col("block").cast("decimal(18, 0)")
    int_weight = col("parts")
    slot_bounds = {
        "release": _integer_divide(block * period, int_weight),
        "deadline": _integer_divide((block + 1) * period + int_weight - 1, int_weight),
    }
    blocks = assign_edf_slots(
        materialise(
            data_blocks.unionByName(sentinels).withColumns(slot_bounds), "blocks"
        ),
        ties=["stream"],
    )
    end_slot = (
        blocks.where(col("block") * block_docs >= col("size"))
        .agg(F.min("slot"))
        .first()[0]
        or 0
    )
    return numbered.join(blocks, ["stream", "block"], "left").select(
        "document",
        "source",
        "copies",
        (int_weight / period).alias("weight"),
        when(int_weight.isNotNull(), col("block")).alias("block"),
        "release",
        "deadline",
        "slot",
        (col("slot") * block_docs + col("number") % block_docs).alias("position"),
        coalesce(col("slot") < end_slot, lit(False)).alias("selected"),
    )
