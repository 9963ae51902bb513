"""Shared test helpers for building small inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.sources.tables import SCHEMAS


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_files(root: Path, files: Mapping[str, str]) -> None:
    """Write text files to their relative paths under ``root``."""
    for key, body in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_text(body, encoding="utf-8")


def make_envelope(*records: object) -> str:
    """Serialize records as the JSON payload of a raw batch."""
    return json.dumps(
        {"meta": {"results": {"total": len(records)}}, "results": records}
    )


def make_batch_key(ingest_date: str, label: str) -> str:
    """Build the batch key for an ingest date formatted as ``yyyy/MM/dd``."""
    return f"bronze/food/{ingest_date}/recalls_{label}.json"


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_nulls_first(
        tuple(row) for row in df.select(*(columns or df.columns)).collect()
    )


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in ascending order with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_files_listed_by_spark(spark: SparkSession) -> int:
    """Return the cumulative number of files discovered by Spark's file listing in this process."""
    metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    return metrics.METRIC_FILES_DISCOVERED().getCount()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(sql))


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert columns, types and rows match the SQL result, ignoring row order and float rounding."""
    actual = _normalize_types(result_df.toArrow())
    expected = _normalize_types(run_sql(data_dir, sql))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for found, wanted in zip(_to_sorted_tuples(actual), _to_sorted_tuples(expected)):
        assert found == wanted or all(
            map(_is_close, found, wanted)
        ), f"{found} != {wanted}"


def _normalize_types(arrow_table: pa.Table) -> pa.Table:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type

    return arrow_table.cast(
        pa.schema(
            [(field.name, normalize_type(field.type)) for field in arrow_table.schema]
        )
    )


def _to_sorted_tuples(arrow_table: pa.Table) -> list[tuple]:
    return sort_nulls_first(
        zip(*(column.to_pylist() for column in arrow_table.columns))
    )


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
