"""Key salting for joining per-document results back to input rows that may be heavily duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from waveloom.operators.relational import LARGEST_GROUPS
from waveloom.sources.folders import materialise

COPIES_PER_SALT = 1024
SALTED_JOIN_KEYS = ["document", "salt"]


def prepare_salted_join(
    docs: DataFrame, key: Column, results: DataFrame, copies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return `docs`, with each row packed into a struct `row`, and `results`, salted to join on `SALTED_JOIN_KEYS`.

    `key` identifies a row's `document`, and `copies` holds each document's row count. A document gets one
    salt per `COPIES_PER_SALT` rows, and its results are replicated for each salt. A row's salt is derived
    from its input partition, so it is stable across task retries. Only the `LARGEST_GROUPS` most duplicated
    keys are broadcast; no other key can account for more than `1 / LARGEST_GROUPS` of the rows.
    """
    hot_keys = (
        copies.where(col("copies") > COPIES_PER_SALT)
        .orderBy(desc("copies"))
        .limit(LARGEST_GROUPS)
    )
    salt_counts = hot_keys.select(
        "document", ceil(col("copies") / COPIES_PER_SALT).alias("salts")
    )
    hot_keys = broadcast(materialise(salt_counts, "crowded-documents"))
    n_salts = coalesce("salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, "document", "left").withColumn("salt", salt).drop("salts")
        )

    keyed_docs = docs.select(key.alias("document"), struct("*").alias("row"))
    all_salts = explode(sequence(lit(0), n_salts - 1))
    return with_salt(keyed_docs, spark_partition_id() % n_salts), with_salt(
        results, all_salts
    )
