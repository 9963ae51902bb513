"""Recall trends: disclosure lag, weekly spikes, open backlog and time to closure.

Each report pre-aggregates recalls by day, week or month before applying window functions. Window
partition size is therefore bounded by the number of periods, regardless of data skew.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.dates import has_lag, is_plausible_date, lag_days
from larder.functions.hazard import HAZARDS


def compute_lag_percentiles(
    silver: DataFrame, today: date, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank disclosure lag percentiles by report year and classification."""
    group_window = Window.partitionBy("year", "classification")
    histogram = (
        silver.filter(has_lag(today))
        .withColumns({"year": F.year("report_date"), "lag": lag_days(today)})
        .groupBy("year", "classification", "lag")
        .count()
        .withColumn("up_to_here", F.sum("count").over(group_window.orderBy("lag")))
        .withColumn("total", F.sum("count").over(group_window))
    )

    def percentile(p: int) -> Column:
        reaches_rank = F.col("up_to_here") * 100 >= F.col("total") * p
        return F.min(F.when(reaches_rank, F.col("lag"))).alias(f"p{p}_lag")

    return histogram.groupBy("year", "classification").agg(
        F.sum("count").alias("recalls"),
        F.min("lag").alias("min_lag"),
        (F.sum(F.col("lag") * F.col("count")) / F.sum("count")).alias("avg_lag"),
        *map(percentile, percentiles),
        F.max("lag").alias("max_lag"),
    )


def detect_weekly_spikes(
    silver: DataFrame, today: date, baseline_weeks: int = 12, factor: int = 2
) -> DataFrame:
    """Flag spikes in zero-filled weekly counts per hazard against the preceding weeks' average."""
    reports = silver.filter(is_plausible_date("report_date", today)).withColumn(
        "week_start", F.trunc("report_date", "week")
    )
    weeks = F.sequence(
        F.min("week_start"), F.max("week_start"), F.expr("INTERVAL 7 DAYS")
    )
    grid = (
        reports.agg(weeks.alias("weeks"))
        .select(F.explode("weeks").alias("week_start"))
        .withColumn("hazard_category", F.explode(F.lit(list(HAZARDS))))
    )
    counts = reports.groupBy(*grid.columns).agg(F.count("*").alias("recalls"))

    by_week = Window.partitionBy("hazard_category").orderBy("week_start")
    rolling_sum = F.sum("recalls").over(by_week.rowsBetween(-baseline_weeks, -1))
    baseline = F.when(
        F.row_number().over(by_week) > baseline_weeks, rolling_sum / baseline_weeks
    )
    return (
        grid.join(counts, grid.columns, "left")
        .fillna(0)
        .withColumn("baseline", baseline)
        .withColumn(
            "spike", (F.col("recalls") > factor * F.col("baseline")).eqNullSafe(True)
        )
    )


def compute_monthly_backlog(silver: DataFrame, today: date) -> DataFrame:
    """Compute the count and mean age of open recalls per class at each completed month end.

    A recall enters the backlog in its initiation month and leaves it in its termination month.
    Running totals of those two events avoid exploding each recall into one row per open month.
    """
    cutoff_month = F.lit((today + timedelta(1)).replace(day=1))
    opened = F.trunc("recall_initiation_date", "month")
    closed = F.least(F.trunc("termination_date", "month"), cutoff_month)
    events = silver.filter(
        is_plausible_date("recall_initiation_date", today) & (opened < closed)
    ).select(
        "classification",
        F.unix_date("recall_initiation_date").alias("start_day"),
        F.stack(F.lit(2), opened, F.lit(1), closed, F.lit(-1)).alias("month", "sign"),
    )
    by_month = Window.partitionBy("classification").orderBy("month")
    backlog = (
        events.groupBy("classification", "month")
        .agg(
            F.sum("sign").alias("recalls"),
            F.sum(F.col("sign") * F.col("start_day")).alias("days"),
        )
        .select(
            "classification",
            "month",
            F.months_between(F.lead("month").over(by_month), "month")
            .cast("int")
            .alias("months"),
            F.sum("recalls").over(by_month).alias("open_recalls"),
            F.sum("days").over(by_month).alias("start_days"),
        )
        .filter(F.col("open_recalls") > 0)
    )
    month_end = F.last_day(F.add_months("month", "later"))
    total_age = F.unix_date(month_end) * F.col("open_recalls") - F.col("start_days")
    return backlog.withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.col("months") - 1))
    ).select(
        month_end.alias("month_end"),
        "classification",
        "open_recalls",
        (total_age / F.col("open_recalls")).alias("avg_age_days"),
    )


def estimate_survival_curves(silver: DataFrame, today: date) -> DataFrame:
    """Estimate the fraction of recalls still open by days elapsed, per class (Kaplan-Meier)."""
    started = F.col("recall_initiation_date")
    ended = F.col("termination_date")
    durations = (
        silver.filter(is_plausible_date("recall_initiation_date", today))
        .filter(ended.isNull() | (ended >= started))
        .groupBy(
            "classification",
            F.datediff(F.least(ended, F.lit(today)), started).alias("days"),
        )
        .agg(F.count("*").alias("recalls"), F.count_if(ended <= today).alias("closed"))
    )
    by_class = Window.partitionBy("classification")
    survival_prob = F.product(1 - F.col("closed") / F.col("at_risk")).over(
        by_class.orderBy("days")
    )
    return (
        durations.withColumn(
            "at_risk", F.sum("recalls").over(by_class.orderBy(F.desc("days")))
        )
        .filter(F.col("closed") > 0)
        .select(
            "classification",
            "days",
            "at_risk",
            "closed",
            survival_prob.alias("still_open"),
        )
    )
