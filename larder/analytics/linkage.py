"""Record linkage: cluster firm name variants and group recalls into incidents.

To avoid pairwise comparisons, records that share a key are linked to one representative of that key.
This yields at most one edge per record and key; the clusters are the connected components.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.values import hash_columns, null_if_empty
from larder.operators.components import with_component
from larder.operators.skew import salted_join
from larder.runtime import materialize
from larder.schema import FIRM, KEY, REASON


def cluster_firm_names(silver: DataFrame, min_fuzzy_length: int = 8) -> DataFrame:
    """Cluster firm names within edit distance 1, ignoring case, spaces, commas and periods.

    Fuzzy matching applies only between normalized names of at least ``min_fuzzy_length`` characters.
    Each name is returned with its cluster's most frequent name, variant count and recall count.
    """
    names = materialize(
        silver.filter(F.col(FIRM).isNotNull())
        .groupBy(FIRM)
        .agg(F.count("*").alias("recall_count"))
        .withColumn("form", F.translate(F.lower(FIRM), " ,.", ""))
        .withColumn("node", hash_columns("form"))
    )
    fuzzy_candidates = (
        names.filter(F.length("form") >= min_fuzzy_length)
        .select("node", "form")
        .distinct()
    )
    members = with_component(
        names.drop("form"), _build_single_edit_edges(fuzzy_candidates), spread_by=FIRM
    )
    cluster_stats = members.groupBy("component").agg(
        F.min(F.struct(-F.col("recall_count"), FIRM))[FIRM].alias("main_name"),
        F.count("*").alias("spellings"),
        F.sum("recall_count").alias("group_recalls"),
    )
    return salted_join(members, cluster_stats, ["component"], spread_by=FIRM).drop(
        "component"
    )


def _build_single_edit_edges(normalized_names: DataFrame) -> DataFrame:
    """Build edges connecting names that are one insertion, deletion or substitution apart.

    Each name is expanded into its single-character deletion variants. Two names differ by a
    substitution if deleting the same position gives the same variant, and by an insertion if one
    is a variant of the other. Each (position, variant) group is bounded by the alphabet size.
    """
    delete_pos = F.col("cut")
    variant = F.concat(F.left("form", delete_pos - 1), F.substr("form", delete_pos + 1))
    variants = normalized_names.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), F.length("form")))
    ).select("node", "cut", hash_columns(variant.alias("form")).alias("rest"))
    is_existing_name = F.min("cut").over(Window.partitionBy("rest")) == 0
    representative_node = F.min("node").over(Window.partitionBy("rest", "cut"))
    return variants.withColumn("is_a_form", is_existing_name).select(
        F.col("node").alias("a"),
        F.when(F.col("is_a_form"), F.col("rest"))
        .otherwise(representative_node)
        .alias("b"),
    )


def assign_incidents(silver: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Assign each recall to an incident, identified by the incident's smallest recall number.

    Recalls are linked by a ``start`` key (same firm and initiation date) or by a ``wave`` (a session
    of reports with the same reason and no gap above ``max_gap_days``). Incidents are the connected
    components. Recalls that share both are pre-aggregated and only expanded in the final join.
    """
    firm = null_if_empty(FIRM)
    has_start_key = firm.isNotNull() & F.col("recall_initiation_date").isNotNull()
    has_session = null_if_empty(REASON).isNotNull() & F.col("report_date").isNotNull()
    # Fall back to the recall number if the firm or date is missing, so every recall has a graph node.
    start_key = F.when(
        has_start_key, hash_columns(FIRM, "recall_initiation_date")
    ).otherwise(hash_columns(KEY))
    recalls = silver.select(
        KEY,
        firm.alias("firm"),
        start_key.alias("start"),
        F.when(has_session, hash_columns(REASON)).alias("reason"),
        "report_date",
    )
    recall_groups = materialize(
        recalls.groupBy("start", "firm", "reason", "report_date").agg(
            F.min(KEY).alias("first"), F.count("*").alias("recalls")
        )
    )

    groups_with_reason = recall_groups.filter(F.col("reason").isNotNull())
    sessions = _sessionize_reasons(
        groups_with_reason.select("reason", "report_date").distinct(), max_gap_days
    )
    sessionized_groups = salted_join(
        groups_with_reason, sessions, ["reason", "report_date"], spread_by="start"
    )
    edges = sessionized_groups.select(
        F.col("start").alias("a"), F.col("wave").alias("b")
    )

    nodes = recall_groups.groupBy("start", "firm").agg(
        F.min("first").alias("first"), F.sum("recalls").alias("recalls")
    )
    members = materialize(
        with_component(nodes.withColumn("node", F.col("start")), edges, "first")
    )
    incident_stats = members.groupBy("component").agg(
        F.min("first").alias("incident"),
        F.sum("recalls").alias("incident_recalls"),
        F.count_distinct("firm").alias("incident_firms"),
    )
    incident_lookup = salted_join(
        members.select("start", "component"), incident_stats, ["component"], "start"
    )
    assignments = salted_join(
        recalls.select(KEY, "start"), incident_lookup, ["start"], spread_by=KEY
    )
    return assignments.drop("start", "component")


def _sessionize_reasons(reason_dates: DataFrame, max_gap_days: int) -> DataFrame:
    """Assign a session id (``wave``) to each distinct reason and report date.

    Each window partition has at most one row per day, which bounds its size.
    """
    reason_window = Window.partitionBy("reason").orderBy("report_date")
    gap_days = F.datediff("report_date", F.lag("report_date").over(reason_window))
    session_start = F.when(
        gap_days.isNull() | (gap_days > max_gap_days), F.col("report_date")
    )
    return (
        reason_dates.withColumn("opening", session_start)
        .withColumn("opened", F.max("opening").over(reason_window))
        .select("reason", "report_date", hash_columns("reason", "opened").alias("wave"))
    )
