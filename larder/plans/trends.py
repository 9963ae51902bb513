"""Queries for recall trends over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import trends
from larder.functions.hazard import HAZARDS
from larder.plans import sql
from larder.plans.snapshot import TODAY
from larder.sources.tables import read_silver, read_table


def lag_percentiles(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute exact lag percentiles by report year and class, since outliers skew the mean."""
    return trends.compute_lag_percentiles(
        read_table(spark, data_dir, "silver_recalls"), today
    )


LAG_PERCENTILES_SQL = f"""
    WITH groups AS (
        SELECT year(report_date)::INT AS year, classification, count(*) AS recalls,
            list(lag_days ORDER BY lag_days) AS lags
        FROM {sql.LAGS} GROUP BY ALL)
    SELECT year, classification, recalls, lags[1] AS min_lag, list_avg(lags) AS avg_lag,
        lags[(50 * recalls + 99) // 100] AS p50_lag, lags[(90 * recalls + 99) // 100] AS p90_lag,
        lags[(99 * recalls + 99) // 100] AS p99_lag, lags[-1] AS max_lag
    FROM groups"""


def weekly_hazard_spikes(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Flag weekly volume spikes per hazard against a rolling baseline, zero-filling empty weeks."""
    return trends.detect_weekly_spikes(read_silver(spark, data_dir), today)


WEEKLY_HAZARD_SPIKES_SQL = f"""
    WITH reports AS (
        SELECT recall_number, date_trunc('week', report_date)::DATE AS week_start, hazard_category
        FROM {sql.SILVER} WHERE report_date BETWEEN DATE '2004-01-01' AND {sql.TODAY}),
    weeks AS (
        SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
            AS week_start
        FROM reports),
    counts AS (
        SELECT week_start, hazard_category, count(recall_number) AS recalls
        FROM (SELECT week_start, unnest({list(HAZARDS)}) AS hazard_category FROM weeks)
        LEFT JOIN reports USING (week_start, hazard_category) GROUP BY ALL)
    SELECT *, CASE WHEN count(*) OVER recent = 12 THEN avg(recalls) OVER recent END AS baseline,
        coalesce(recalls > 2 * baseline, false) AS spike
    FROM counts WINDOW recent AS (
        PARTITION BY hazard_category ORDER BY week_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
    """


def open_recall_backlog(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute the count and average age of open recalls by class at each month end."""
    return trends.compute_monthly_backlog(
        read_table(spark, data_dir, "silver_recalls"), today
    )


OPEN_RECALL_BACKLOG_SQL = """
    WITH months AS (
        SELECT last_day(first) AS month_end
        FROM generate_series(DATE '2004-01-01', DATE '2026-09-01', INTERVAL 1 MONTH) AS m(first))
    SELECT month_end, classification, count(*) AS open_recalls,
        avg(month_end - recall_initiation_date) AS avg_age_days
    FROM months JOIN silver_recalls
        ON recall_initiation_date BETWEEN DATE '2004-01-01' AND month_end
        AND coalesce(termination_date, DATE 'infinity') > month_end
    GROUP BY ALL"""


def time_to_termination(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Estimate Kaplan-Meier survival curves by class, treating open recalls as right-censored."""
    return trends.estimate_survival_curves(
        read_table(spark, data_dir, "silver_recalls"), today
    )


TIME_TO_TERMINATION_SQL = f"""
    WITH spells AS (
        SELECT classification, coalesce(termination_date <= {sql.TODAY}, false) AS is_closed,
            (if(is_closed, termination_date, {sql.TODAY}) - recall_initiation_date)::INT AS days
        FROM silver_recalls
        WHERE {sql.PLAUSIBLE_START} AND (termination_date < recall_initiation_date) IS NOT TRUE),
    steps AS (
        SELECT classification, days, at_risk, count(*) AS closed
        FROM (
            SELECT *, count(*) OVER (PARTITION BY classification ORDER BY days DESC) AS at_risk
            FROM spells)
        WHERE is_closed GROUP BY ALL)
    SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY classification ORDER BY days)
        AS still_open
    FROM steps"""
