"""Helpers for reading corpus tables, building row keys and joining results back to rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.skew import salted_join
from larder.runtime import materialize

# Maximum size of the broadcast side of a join, measured as serialized JSON.
BROADCAST_BYTES = 32 * 1024**2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def empty_if_null(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def row_key(docs: DataFrame, id_column: str, text_column: str) -> Column:
    """Build a compact, non-null row key as a struct of ``id`` and ``text_hash``.

    Rows with duplicate or null ids get distinct keys unless their texts are also equal.
    """
    return F.struct(
        docs[id_column].alias("id"), F.xxhash64(docs[text_column]).alias("text_hash")
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Materialize ``lookup_df`` and join ``df`` to it, broadcasting it if it is small enough.

    Otherwise fall back to a shuffle join that salts the hot keys of ``df``.
    """
    materialized_df = materialize(lookup_df)
    if _fits_broadcast(materialized_df):
        return df.join(F.broadcast(materialized_df), list(on), how)
    return salted_join(df, materialized_df, on, spread_by, how)


def filter_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Filter ``df`` with a ``semi`` or ``anti`` join of ``key`` to ``row_key`` in ``keys_df``.

    The keys are materialized first, then broadcast if they are small enough.
    """
    materialized_df = materialize(keys_df.select("row_key"))
    lookup_df = (
        F.broadcast(materialized_df)
        if _fits_broadcast(materialized_df)
        else materialized_df
    )
    return df.join(lookup_df, key == lookup_df["row_key"], how)


def _fits_broadcast(df: DataFrame) -> bool:
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES
