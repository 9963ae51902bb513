"""Compare named queries with their reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.types import StructType

from larder.plans.catalog import named_queries, get_reference_sql
from tests.support import assert_matches_sql

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
SIZE_DEPENDENT = [
    *(
        "firm_repeat_recalls",
        "label_by_rule_table",
        "page_assembly",
        "paged_fetch_landing",
    ),
    *("recall_version_history", "rule_parity", "run_windows", "status_transitions"),
    *("latest_class_one", "stream_batch_quality", "stream_gold_counts"),
    *("firm_name_groups", "keyword_suggestions", "recall_incident_groups"),
    *("batch_retraction", "open_recall_recheck"),
]
NON_SQL_QUERY_SCHEMAS = {
    "approx_distinct_recalls": "period string, records long, recalls long, firms long",
    "approx_frequent_firms": "recalling_firm string, records long, total_records long",
    "approx_lag_quantiles": "state string, percentile int, recalls long, lag_days int",
    "bronze_compaction": """object_key string, pos long, last_updated string, declared long,
        recall_number string, meta string, record string""",
    "disclosure_lag_model": """year int, classification string, hazard_category string,
        recalls long, avg_lag double, expected_lag double""",
    "hazard_model": "source string, id string, predicted_label string, confidence double",
    "other_reason_topics": """topic int, top_words string, recalls long, pct double, reasons long,
        cohesion double, example string""",
    "placeholder_key_recovery": """recalling_firm string, product_description string,
        recall_initiation_date string, surrogate_key string, status string, classification string,
        report_date string, copies long""",
    "severity_model": """recall_number string, classification string, predicted_class string,
        class_one_probability double""",
}


def check(spark, name, data_dir):
    query = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), data_dir, get_reference_sql(query))


@pytest.fixture(scope="class")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    get_fixture = request.getfixturevalue
    yield {
        (name, folder): pool.submit(
            check, spark.newSession(), name, get_fixture(folder)
        )
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


class TestAgainstSql:
    @pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query(self, comparisons, name, folder):
        comparisons[name, folder].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_large_table_code_paths_match_sql(spark, odd_dir, tiny_limits, name):
    check(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_non_sql_queries_return_expected_schema_on_edge_case_tables(
    spark, odd_dir, name
):
    result = QUERIES[name](spark, odd_dir)
    expected = StructType.fromDDL(NON_SQL_QUERY_SCHEMAS[name])
    assert result.schema.simpleString() == expected.simpleString() and result.collect()
