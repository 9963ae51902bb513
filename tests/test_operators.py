import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from larder.operators.cleaning import build_silver_recalls, select_record_fields
from larder.operators.components import connected_components
from larder.operators.labelling import label_with_function
from larder.operators.latest import get_latest_records
from larder.operators.merge import merge, classify_merge_actions, filter_newer_versions
from larder.operators.numbering import with_position
from larder.operators.runs import value_runs
from larder.operators.skew import find_hot_keys, is_hot_key, salted_join
from larder.schema import RECORD_FIELDS
from tests.brute_force import connected_groups
from tests.support import (
    sort_nulls_first,
    make_batch_key,
    get_physical_plan,
    collect_sorted,
    table,
)


def make_bronze_records(spark, *rows):
    columns = ("batch_key", "pos", "recall_number", "state", "report_date")
    return table(spark, "bronze_records", [dict(zip(columns, row)) for row in rows])


def test_latest_record_depends_only_on_batch_key_and_position(spark):
    backfill_key = make_batch_key("2026/10/01", "2026_full")
    daily_key = make_batch_key("2026/10/01", "daily_a")
    records = make_bronze_records(
        spark,
        (daily_key, 0, "A", None, "20200101"),
        (backfill_key, 9, "A", "CA", "20260101"),
        (daily_key, 10, "N/A", "NY", None),
        (daily_key, 9, "N/A", "TX", None),
        (daily_key, 11, None, "WA", None),
    )
    assert collect_sorted(get_latest_records(records), "recall_number", "state") == [
        ("A", None),
        ("N/A", "NY"),
    ]


def test_select_record_fields_drops_unknown_and_fills_missing_columns(spark):
    records = spark.createDataFrame(
        [(7, "x", 1)], "recall_number int, surprise string, pos int"
    )
    assert select_record_fields(records).columns == list(RECORD_FIELDS)
    assert collect_sorted(build_silver_recalls(records, ["pos"])) == [
        ("7", *[None] * 10, "other")
    ]


def test_merge_replaces_whole_rows_and_classifies_actions(spark):
    target = spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int")
    source = spark.createDataFrame([(None, "b"), (2, "c")], "v int, k string")
    assert collect_sorted(merge(target, source, ["k"])) == [
        ("a", 1),
        ("b", None),
        ("c", 2),
    ]
    assert collect_sorted(classify_merge_actions(target, source, "k")) == [
        ("b", "updated"),
        ("c", "inserted"),
    ]


def test_merge_replaces_whole_rows_and_is_idempotent(spark):
    target = spark.createDataFrame(
        [("kept", 1), ("hit", 1), (None, 1)], "k string, v int"
    )
    source = spark.createDataFrame(
        [("hit", None), ("new", 2), (None, 2)], "k string, v int"
    )
    merged = merge(target, source, ["k"])
    assert collect_sorted(merged) == [(None, 2), ("hit", None), ("kept", 1), ("new", 2)]
    assert collect_sorted(merge(merged, source, ["k"])) == collect_sorted(merged)


def test_filter_newer_versions_keeps_only_new_keys_and_higher_versions(spark):
    schema = "k string, version int"
    target = spark.createDataFrame([("a", 5), ("b", 5), ("c", 5), ("d", None)], schema)
    source = spark.createDataFrame(
        [("a", 4), ("b", 5), ("c", 6), ("d", 0), ("e", 0)], schema
    )
    assert collect_sorted(
        filter_newer_versions(source, target, "k", ["version"]), "k"
    ) == [
        ("c",),
        ("d",),
        ("e",),
    ]


def test_hot_keys_are_detected_and_salted_join_matches_plain_join(spark, tiny_limits):
    skewed_df = spark.range(3_000).withColumn(
        "k", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )
    hot_keys = find_hot_keys(skewed_df, ["k"])
    assert list(hot_keys.values()) == [pytest.approx(8 / 3)]
    assert collect_sorted(
        skewed_df.filter(is_hot_key(hot_keys, ["k"])).select("k").distinct()
    ) == [(0,)]
    assert find_hot_keys(skewed_df, ["id"]) == {}

    lookup_df = spark.range(0, 3_000, 2).select(
        F.col("id").alias("k"), (-F.col("id")).alias("name")
    )
    for how in ("inner", "left", "left_semi"):
        joined = salted_join(skewed_df, lookup_df, ["k"], "id", how)
        assert "salt" in get_physical_plan(joined)
        assert collect_sorted(joined) == collect_sorted(
            skewed_df.join(lookup_df, "k", how)
        )


def test_salted_join_spreads_hot_key_across_partitions(spark, tiny_limits):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(9_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS k")
    joined = salted_join(skewed_df, session.range(9_000).toDF("k"), ["k"], "id")
    partition_sizes = Counter(
        partition for (partition,) in joined.select(F.spark_partition_id()).collect()
    )
    assert (
        partition_sizes.total() == 9_000
        and max(partition_sizes.values()) < 1.5 * 9_000 / 8
    )


@pytest.mark.parametrize("data_type", ["bigint", "string"])
def test_positions_are_exact_and_slices_small_for_skewed_values(
    spark, tiny_limits, data_type
):
    values = [*range(400), *(2**power for power in range(10, 62)), -(2**62)]
    df = spark.createDataFrame(
        [(value % 3 == 0, value) for value in values], ["g", "v"]
    )
    df = df.withColumn("v", F.col("v").cast(data_type))
    numbered = with_position(df, ["g"], "v", len(values))
    assert collect_sorted(numbered, "g", "v", "offset") == [
        (*row, position)
        for _, group_rows in groupby(collect_sorted(df), key=lambda row: row[0])
        for position, row in enumerate(group_rows)
    ]
    assert (
        numbered.groupBy("slice").count().agg(F.max("count")).first()[0]
        < len(values) / 8
    )


@pytest.mark.parametrize("is_split", [False, True])
def test_value_runs_match_sequential_reference(spark, request, is_split):
    if is_split:
        request.getfixturevalue("tiny_limits")
    rng, records, state = random.Random(1), [], None
    for batch_key in "abcd":
        for pos in range(60):
            state = rng.choice(["CA", "NY", None]) if rng.random() < 0.12 else state
            records.append((batch_key, pos, rng.choice(["N/A", f"F-{pos % 9}"]), state))

    expected = []
    for recall_number in {record[2] for record in records}:
        history = [record for record in records if record[2] == recall_number]
        runs = [
            (value, list(run))
            for value, run in groupby(history, key=lambda record: record[3])
        ]
        for i, (value, run) in enumerate(runs):
            previous = runs[i - 1][0] if i else None
            next_batch = runs[i + 1][1][0][0] if i + 1 < len(runs) else None
            last_batch = None if next_batch else run[-1][0]
            expected.append(
                (
                    recall_number,
                    i + 1,
                    value,
                    previous,
                    len(run),
                    run[0][0],
                    next_batch,
                    last_batch,
                )
            )

    duplicated_df = make_bronze_records(spark, *records, *records[::3])
    assert collect_sorted(
        value_runs(duplicated_df, F.col("state"))
    ) == sort_nulls_first(expected)


@pytest.mark.parametrize("is_split", [False, True])
def test_connected_components_on_chain_star_and_random_graphs(spark, request, is_split):
    if is_split:
        request.getfixturevalue("tiny_limits")
    rng = random.Random(2)
    chain = rng.sample(range(150), 150)
    edges = {*zip(chain, chain[1:]), *((200, leaf) for leaf in range(201, 280))}
    edges |= {tuple(rng.sample(range(300, 400), 2)) for _ in range(45)}
    expected = connected_groups(
        {node for edge in edges for node in edge},
        lambda a, b: (a, b) in edges or (b, a) in edges,
    )

    edges_df = spark.createDataFrame([*edges, (999, 999), (998, None)], "a int, b int")
    actual = dict(connected_components(edges_df).collect())
    assert actual.keys() == expected.keys()
    assert all(actual[node] in component for node, component in expected.items())
    assert len(set(actual.values())) == len(set(expected.values()))


def test_label_with_function_accepts_any_column_and_callable(spark):
    states = spark.createDataFrame([("ca",), ("ca",), ("",), (None,)], "state string")
    labelled = label_with_function(states, "state", {None: "?", "ca": "CA"}.get)
    assert collect_sorted(labelled) == [
        (None, "?"),
        ("", None),
        ("ca", "CA"),
        ("ca", "CA"),
    ]
