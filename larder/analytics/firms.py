"""Firm-level reports on the silver table. Firm names are matched exactly, without normalization."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.dates import is_plausible_date, lag_days
from larder.functions.hazard import HAZARDS
from larder.operators.latest import top_per_group
from larder.operators.skew import salted_join
from larder.schema import CLASS_ONE, FIRM, KEY, ONGOING


def build_firm_scorecards(silver: DataFrame, today: date) -> DataFrame:
    """Return each firm's rank, recall count, severity, ongoing recalls, mean lag and top hazard."""
    hazard_sort_keys = [
        F.struct(
            (-F.count_if(F.col("hazard_category") == name)).alias("rarity"),
            F.lit(name).alias("hazard"),
        )
        for name in HAZARDS
    ]
    firm_stats = (
        silver.filter(F.col(FIRM).isNotNull())
        .groupBy(FIRM)
        .agg(
            F.count("*").alias("recall_count"),
            F.count_if(F.col("classification") == CLASS_ONE).alias("class_one"),
            F.count_if(F.col("status") == ONGOING).alias("ongoing"),
            F.min("report_date").alias("first_report"),
            F.max("report_date").alias("last_report"),
            F.avg(lag_days(today)).alias("avg_lag"),
            F.least(*hazard_sort_keys)["hazard"].alias("main_hazard"),
        )
    )
    # Rank the distinct recall counts instead of the firms. For N recalls they sum to at most N, so
    # there are fewer than sqrt(2N) of them: 1.5 million 16-byte rows for a trillion recalls.
    num_higher_ranked = F.sum("count").over(
        Window.orderBy(F.desc("recall_count"))
    ) - F.col("count")
    count_histogram = firm_stats.groupBy("recall_count").count()
    ranks = count_histogram.select(
        "recall_count", (num_higher_ranked + 1).alias("firm_rank")
    )
    return firm_stats.join(F.broadcast(ranks), "recall_count").select(
        FIRM, "firm_rank", *firm_stats.columns[1:]
    )


def compute_firm_recall_history(
    silver: DataFrame, today: date, lookback_days: int = 365
) -> DataFrame:
    """For each recall, compute days since the firm's previous recall and its trailing recall counts.

    Rows are pre-aggregated per firm and day, so even the largest firm's window partition is
    bounded by the number of days.
    """
    date_col = "recall_initiation_date"
    recalls = silver.filter(
        F.col(FIRM).isNotNull() & is_plausible_date(date_col, today)
    )
    firm_window = Window.partitionBy(FIRM).orderBy("day")
    trailing_window = firm_window.rangeBetween(-lookback_days, -1)
    daily_stats = (
        recalls.groupBy(FIRM, date_col)
        .agg(
            F.count("*").alias("recalls"),
            F.count_if(F.col("classification") == CLASS_ONE).alias("class_one"),
        )
        .withColumn("day", F.unix_date(date_col))
        .select(
            FIRM,
            date_col,
            (F.col("day") - F.lag("day").over(firm_window)).alias(
                "days_since_previous"
            ),
            F.coalesce(F.sum("recalls").over(trailing_window), F.lit(0)).alias(
                "prior_year_recalls"
            ),
            F.coalesce(F.sum("class_one").over(trailing_window), F.lit(0)).alias(
                "prior_year_class_one"
            ),
        )
    )
    joined = salted_join(
        recalls.select(KEY, FIRM, date_col), daily_stats, [FIRM, date_col], KEY
    )
    return joined.select(KEY, *daily_stats.columns)


def leaders_by_state(silver: DataFrame, limit: int = 20) -> DataFrame:
    """Return each state's top firms by recall count, with their percentage of the state total."""
    recalls_with_state = silver.filter(F.col("state").isNotNull())
    counts = (
        recalls_with_state.filter(F.col(FIRM).isNotNull())
        .groupBy("state", FIRM)
        .agg(F.count("*").alias("recall_count"))
    )
    top_firms = top_per_group(counts, ["state"], [F.desc("recall_count"), FIRM], limit)
    pct = 100.0 * F.col("recall_count") / F.col("count")
    return top_firms.join(recalls_with_state.groupBy("state").count(), "state").select(
        "state", "place", FIRM, "recall_count", pct.alias("pct")
    )
