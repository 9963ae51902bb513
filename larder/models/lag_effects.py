"""Least-squares model of disclosure lag as year effect + class effect + hazard effect.

Lags are aggregated to one weighted mean per cell, which gives the same fit. Typos can inflate the
cardinality of year or class, so the higher-cardinality factor is absorbed in Spark by demeaning
within its groups (the Frisch-Waugh-Lovell theorem). This leaves one equation per hazard and per
level of the other factor, whose cardinality is bounded by the number of calendar years.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.dates import has_lag, lag_days
from larder.functions.values import nested_literal
from larder.runtime import materialize

_LAG = "lag"


def expected_lags(silver: DataFrame, today: date) -> DataFrame:
    """Return the recall count, mean lag and fitted lag per report year, class and hazard."""
    cells_df = materialize(
        silver.filter(has_lag(today))
        .groupBy(
            F.year("report_date").alias("year"), "classification", "hazard_category"
        )
        .agg(F.count("*").alias("recalls"), F.avg(lag_days(today)).alias("avg_lag"))
    )
    count_exprs = [
        F.count_distinct(F.struct(name)).alias(name)
        for name in ("year", "classification")
    ]
    cardinalities = cells_df.agg(*count_exprs).first().asDict()
    solved_column, absorbed_column = sorted(cardinalities, key=cardinalities.get)
    levels = [F.to_json(F.struct(name)) for name in (solved_column, "hazard_category")]

    effects = nested_literal(
        _fit_fixed_effects(cells_df, levels, absorbed_column), "map<string, double>"
    )
    partial_fit = sum(effects[level] for level in levels)
    window = Window.partitionBy(absorbed_column)
    residual_sum = F.sum(F.col("recalls") * (F.col("avg_lag") - partial_fit)).over(
        window
    )
    return cells_df.withColumn(
        "expected_lag", partial_fit + residual_sum / F.sum("recalls").over(window)
    )


def _fit_fixed_effects(
    cells: DataFrame, levels: Sequence[Column], absorbed_column: str
) -> dict[str, float]:
    """Solve the normal equations for both ``levels``, demeaned by ``absorbed_column``."""
    # Each cell has one sum per variable: its count for each of its two levels, and its total lag.
    # Within-group scatter is the sum of outer products over cells minus the sum over groups.
    cell_size = F.col("recalls").cast("double")
    sums = F.create_map(
        levels[0],
        cell_size,
        levels[1],
        cell_size,
        F.lit(_LAG),
        cell_size * F.col("avg_lag"),
    )
    cell_sums_df = cells.select(
        absorbed_column, cell_size.alias("size"), sums.alias("sums")
    )
    group_sums_df = (
        cell_sums_df.select(absorbed_column, "size", F.explode("sums"))
        .groupBy(absorbed_column, "key")
        .agg(F.sum("size").alias("size"), F.sum("value").alias("value"))
        .groupBy(absorbed_column)
        .agg(
            (-F.max("size")).alias("size"),
            F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("sums"),
        )
    )
    entries = (
        cell_sums_df.unionByName(group_sums_df)
        .select("*", F.explode("sums").alias("level", "level_sum"))
        .filter(F.col("level") != _LAG)
        .select("*", F.explode("sums").alias("other", "other_sum"))
        .groupBy("level", "other")
        .agg(
            F.sum(F.col("level_sum") * F.col("other_sum") / F.col("size")).alias(
                "scatter"
            )
        )
        .collect()
    )

    names = sorted({entry.level for entry in entries})
    index_by_name = {name: i for i, name in enumerate([*names, _LAG])}
    system = np.zeros((len(names), len(names) + 1))
    for entry in entries:
        system[index_by_name[entry.level], index_by_name[entry.other]] = entry.scatter
    return dict(
        zip(names, _least_norm_solution(system[:, :-1], system[:, -1]).tolist())
    )


def _least_norm_solution(scatter: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of a singular system, ignoring near-zero eigenvalues."""
    eigvals, eigvecs = np.linalg.eigh(scatter)
    is_nonzero = eigvals > 1e-12 * max(eigvals.max(initial=0.0), 1e4)
    return eigvecs[:, is_nonzero] @ (
        eigvecs[:, is_nonzero].T @ target / eigvals[is_nonzero]
    )
