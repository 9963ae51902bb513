"""Query plans for firm metrics, firm name matching and incident grouping."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import firms, linkage
from larder.plans import sql
from larder.plans.snapshot import TODAY
from larder.sources.tables import read_silver, read_table


def firm_scorecard(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Summarize each firm's volume, severity, ongoing recalls, reporting lag and top hazard."""
    return firms.build_firm_scorecards(read_silver(spark, data_dir), today)


FIRM_SCORECARD_SQL = f"""
    WITH recalls AS (
        SELECT *, count(*) OVER (PARTITION BY recalling_firm, hazard_category) AS alike
        FROM {sql.SILVER} WHERE recalling_firm IS NOT NULL)
    SELECT recalling_firm, rank() OVER (ORDER BY count(*) DESC) AS firm_rank,
        count(*) AS recall_count, count(*) FILTER (classification = 'Class I') AS class_one,
        count(*) FILTER (status = 'Ongoing') AS ongoing,
        min(report_date) AS first_report, max(report_date) AS last_report,
        avg(report_date - recall_initiation_date) FILTER ({sql.PLAUSIBLE_START}) AS avg_lag,
        first(hazard_category ORDER BY alike DESC, hazard_category) AS main_hazard
    FROM recalls GROUP BY recalling_firm"""


def firm_repeat_recalls(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each recall with the recency and frequency of its firm's prior recalls."""
    return firms.compute_firm_recall_history(
        read_table(spark, data_dir, "silver_recalls"), today
    )


FIRM_REPEAT_RECALLS_SQL = f"""
    SELECT recall_number, recalling_firm, recall_initiation_date,
        (recall_initiation_date - max(recall_initiation_date) OVER ever)::INT
            AS days_since_previous,
        count(*) OVER prior_year AS prior_year_recalls,
        count(*) FILTER (classification = 'Class I') OVER prior_year AS prior_year_class_one
    FROM silver_recalls WHERE recalling_firm IS NOT NULL AND {sql.PLAUSIBLE_START}
    WINDOW ever AS (PARTITION BY recalling_firm ORDER BY recall_initiation_date
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
        prior_year AS (PARTITION BY recalling_firm ORDER BY recall_initiation_date
            RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)"""


def top_firms_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top 20 firms by recall count, with their share of the state total."""
    return firms.leaders_by_state(read_table(spark, data_dir, "silver_recalls"))


TOP_FIRMS_BY_STATE_SQL = """
    WITH counts AS (
        SELECT state, recalling_firm, count(*) AS recall_count,
            100 * count(*) / sum(count(*)) OVER (PARTITION BY state) AS pct
        FROM silver_recalls GROUP BY state, recalling_firm)
    SELECT state,
        row_number() OVER (PARTITION BY state ORDER BY recall_count DESC, recalling_firm)::INT
            AS place,
        recalling_firm, recall_count, pct
    FROM counts WHERE state IS NOT NULL AND recalling_firm IS NOT NULL QUALIFY place <= 20"""


def _reachable_sql(match_keys_sql: str) -> str:
    """Build CTEs for the transitive closure of items that share a match key (``tie``)."""
    return f"""
    ties AS ({match_keys_sql}),
    reachable(item, other) AS (
        SELECT item, item FROM ties
        UNION
        SELECT reachable.item, next.item
        FROM reachable JOIN ties ON ties.item = other JOIN ties AS next USING (tie))"""


def firm_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster firm name variants that the exact-match ranking counts as separate firms."""
    return linkage.cluster_firm_names(read_table(spark, data_dir, "silver_recalls"))


# Match keys are the normalized name and its variants with one wildcard substituted or inserted.
_SPELLING_TIES = """
    SELECT recalling_firm AS item, unnest([[form]] || if(length(form) < 8, [], flatten([
        [[form[:i], form[i + 1:]], [form[:i], form[i + 2:]]] FOR i IN range(length(form) + 1)
    ]))) AS tie
    FROM names"""
FIRM_NAME_GROUPS_SQL = f"""
    WITH RECURSIVE names AS (
        SELECT recalling_firm, count(*) AS recall_count,
            regexp_replace({sql.lower("recalling_firm")}, '[ ,.]', '', 'g') AS form
        FROM silver_recalls WHERE recalling_firm IS NOT NULL GROUP BY recalling_firm),
    {_reachable_sql(_SPELLING_TIES)}
    SELECT own.recalling_firm, own.recall_count,
        first(other ORDER BY member.recall_count DESC, other) AS main_name,
        count(*) AS spellings, sum(member.recall_count)::BIGINT AS group_recalls
    FROM names AS own JOIN reachable ON item = own.recalling_firm
    JOIN names AS member ON other = member.recalling_firm GROUP BY 1, 2"""


def recall_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product-level recalls into incidents so each underlying issue is counted once."""
    return linkage.assign_incidents(read_table(spark, data_dir, "silver_recalls"))


# Two report dates are at most 14 days apart if the 15-day windows starting on them overlap.
_INCIDENT_TIES = """
    SELECT recall_number AS item, ['self', recall_number] AS tie FROM silver_recalls
    UNION ALL SELECT recall_number, ['start', recalling_firm, recall_initiation_date::VARCHAR]
    FROM silver_recalls WHERE recalling_firm != '' AND recall_initiation_date IS NOT NULL
    UNION ALL SELECT recall_number,
        ['reason', reason_for_recall, (report_date + unnest(range(15))::INT)::VARCHAR]
    FROM silver_recalls WHERE reason_for_recall != '' AND report_date IS NOT NULL"""
RECALL_INCIDENT_GROUPS_SQL = f"""
    WITH RECURSIVE {_reachable_sql(_INCIDENT_TIES)}
    SELECT item AS recall_number, min(other) AS incident, count(*) AS incident_recalls,
        count(DISTINCT nullif(recalling_firm, '')) AS incident_firms
    FROM reachable JOIN silver_recalls ON other = silver_recalls.recall_number GROUP BY item"""
