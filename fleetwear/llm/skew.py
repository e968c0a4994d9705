"""Joins and range partitioning that stay balanced under heavy key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from fleetwear.operators.joins import shuffle_partitions
from fleetwear.sources.scratch import materialize

# A key is hot if it has more than HOT_KEY_MIN_ROWS rows and more than 1 / MAX_HOT_KEYS of all rows. This guarantees
# fewer than MAX_HOT_KEYS hot keys for any input.
MAX_HOT_KEYS = 100_000
HOT_KEY_MIN_ROWS = 100


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Inner-join `df` to a materialized, fixed-width lookup table with one row per key and its count in `count_col`.

    Hot keys use a broadcast join of fewer than `MAX_HOT_KEYS` rows, so only the remaining rows are shuffled.
    `df` is read twice.
    """
    total_rows = lookup_df.agg(F.sum(count_col)).first()[0] or 0
    hot_lookup_df = lookup_df.filter(
        col(count_col) > max(HOT_KEY_MIN_ROWS, total_rows // MAX_HOT_KEYS)
    )
    cold_df = df.join(broadcast(hot_lookup_df.select(key)), key, "anti")
    return df.join(broadcast(hot_lookup_df), key).unionByName(
        cold_df.join(lookup_df, key)
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Left-join `df` to a lookup table of any size and width that has one row per key.

    Rows are salted with the hash of `salt_by` to spread each key across tasks, and each lookup row is replicated
    only for the salts that occur with its key. `df` is read twice.
    """
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(shuffle_partitions(df)))
    )
    replicated_df = salted_df.select(*on, "_salt").distinct().join(lookup_df, list(on))
    return salted_df.join(replicated_df, [*on, "_salt"], "left").drop("_salt")


def range_partition(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Split `df` into range partitions of roughly equal size, with ascending partition IDs in the `range` column.

    Spark samples the range boundaries, so the result is materialized to keep them stable across reads. `df` is read
    twice.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
