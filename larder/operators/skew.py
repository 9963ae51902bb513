"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.values import nested_literal
from larder.runtime import is_broadcastable, shuffle_partitions

# Keys with fewer rows than this are not worth splitting, regardless of their share of the data.
MIN_HOT_ROWS = 10_000
# Salts hash to arbitrary tasks, so several per task are needed to balance the load.
SALTS_PER_TASK = 16


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> dict[int, float]:
    """Map each hot key's hash to its row count divided by the mean shuffle partition size.

    A key is hot when this ratio exceeds 1 and it has more than ``MIN_HOT_ROWS`` rows. There are
    always fewer hot keys than partitions, which bounds the data collected to the driver. A hash
    collision only causes an ordinary key to be treated as hot.
    """
    key_counts = df.groupBy(F.xxhash64(*key).alias("key_hash")).count()
    rows_per_partition = key_counts.agg(F.sum("count")).scalar() / shuffle_partitions(
        df.sparkSession
    )
    hot_key_counts = key_counts.filter(
        F.col("count") > F.greatest(rows_per_partition, F.lit(MIN_HOT_ROWS))
    )
    return dict(
        hot_key_counts.select("key_hash", F.col("count") / rows_per_partition).collect()
    )


def is_hot_key(hot_key_hashes: Iterable[int], key: Sequence[str]) -> Column:
    """Return whether a row's key hash is among those returned by ``find_hot_keys``."""
    return F.xxhash64(*key).isin(list(hot_key_hashes))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting hot keys to avoid skew.

    Hot key rows are salted by ``spread_by``, a column that varies within a key, and the matching
    lookup rows are replicated for every salt. Other keys are joined as usual, and salting is
    skipped if ``lookup_df`` can be broadcast. ``how`` must be ``inner`` or a left join type.
    """
    hot_keys = {} if is_broadcastable(lookup_df) else find_hot_keys(df, on)
    if not hot_keys:
        return df.join(lookup_df, list(on), how)
    salt_counts = nested_literal(
        [math.ceil(ratio * SALTS_PER_TASK) for ratio in hot_keys.values()], "array<int>"
    )
    salt_count_by_hash = F.map_from_arrays(
        nested_literal(list(hot_keys), "array<bigint>"), salt_counts
    )
    num_salts = F.when(
        is_hot_key(hot_keys, on), salt_count_by_hash[F.xxhash64(*on)]
    ).otherwise(1)
    salted_df = df.withColumn("salt", F.pmod(F.hash(spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "salt"], how).drop("salt")
