"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from larder.operators.merge import merge
from larder.plans.catalog import named_queries
from larder.runtime import materialize
from larder.sources.objects import read_regular_objects
from larder.sources.tables import read_table
from tests.support import get_physical_plan, write_files

QUERIES = named_queries()


@pytest.fixture
def plan(spark, sample_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield lambda name: get_physical_plan(QUERIES[name](spark, sample_dir))
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "name", ["hazard_category", "parse_dates", "label_by_rule_table"]
)
def test_row_level_transforms_avoid_python_udfs_and_shuffles(plan, name):
    assert not re.search("Python|Pandas|Exchange|Join", plan(name))


@pytest.mark.parametrize(
    "name", ["latest_per_key", "late_arrivals", "top_firms_by_state"]
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan(name))


@pytest.mark.parametrize(
    "name", ["recalls_by_firm", "latest_class_one", "dq_longest_lags", "reason_sample"]
)
def test_top_n_queries_avoid_global_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name) and "rangepartitioning" not in plan(
        name
    )


def test_date_filters_are_pushed_down(plan):
    assert "GreaterThanOrEqual(report_date,20260101)" in plan("report_window")
    assert "GreaterThanOrEqual(recall_initiation_date,2004-01-01)" in plan(
        "disclosure_lag"
    )


@pytest.mark.parametrize(
    "name",
    ["load_counts", "silver_snapshots", "extract_completeness", "status_transitions"],
)
def test_unused_text_columns_are_pruned(plan, name):
    assert not re.search(
        "ReadSchema: .*(product_description|reason_for_recall)", plan(name)
    )


def test_regular_files_are_read_and_parsed_once_in_jvm(bronze, tmp_path):
    write_files(tmp_path / "bucket", {"bronze/food/a.json": "{}"})
    files = read_regular_objects(bronze.root, "bronze/food/", ".json")
    plan = get_physical_plan(bronze.scan_arrived(files))
    assert "FileScan binaryFile" in plan and not re.search(
        "Python|Arrow|Exchange", plan
    )
    assert (
        plan.count("(results,ArrayType(Struct")
        == plan.count("(results,ArrayType(String")
        == 1
    )


def test_small_merge_does_not_shuffle_target_table(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    silver = read_table(session, sample_dir, "silver_recalls")
    plan = get_physical_plan(
        merge(silver, materialize(silver.limit(3)), ["recall_number"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
