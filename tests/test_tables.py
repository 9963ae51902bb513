from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from larder.errors import MissingLocationError
from larder.runtime import (
    materialize,
    run_concurrently,
    scratch_folder,
    staged,
    tuned_for_small_files,
)
from larder.sources import versioned
from larder.sources.folders import Folder
from larder.sources.versioned import KeyedTable, VersionedTable
from larder.sources.warehouse import Warehouse
from tests.support import collect_sorted

SCHEMA = "k string, v int"


def test_replacing_table_from_itself_preserves_reader_snapshots(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert not table.exists() and collect_sorted(table.read()) == []
    table.replace(spark.createDataFrame([("a", 1)], SCHEMA))
    snapshot = table.read()
    table.replace(snapshot.withColumn("v", F.col("v") + 1))
    assert (collect_sorted(snapshot), collect_sorted(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )
    assert len(table.obsolete()) == 1


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(spark.createDataFrame([("a", 1)], SCHEMA))
    failing_df = table.read().withColumn(
        "k", F.raise_error("made-up failure").cast("string")
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(failing_df, tag="x")
    assert collect_sorted(table.read()) == [("a", 1)] and not table.has_tag("x")

    table.replace(spark.createDataFrame([("b", 2)], SCHEMA), tag="x")
    assert collect_sorted(table.read()) == [("b", 2)] and table.has_tag("x")
    table.replace(table.read())
    assert table.has_tag("x") and not table.has_tag("y")


@pytest.mark.parametrize("bucket_bytes", [200, 10**9])
def test_upserts_apply_in_order(spark, tmp_path, monkeypatch, bucket_bytes):
    monkeypatch.setattr(versioned, "BUCKET_BYTES", bucket_bytes)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])
    expected = {}
    for changes in (
        {"a": 0, None: 0},
        {"a": 1},
        {"a": 2, "b": 2},
        {None: 3},
        {"b": None},
        {},
    ):
        table.upsert(spark.createDataFrame(list(changes.items()), SCHEMA))
        expected |= changes
        assert dict(table.read().collect()) == expected and table.read().count() == len(
            expected
        )
    assert table.obsolete()
    assert not any(
        path.startswith(old_path)
        for old_path in table.obsolete()
        for path in table.paths()
    )


def test_upsert_rewrites_only_affected_bucket_and_is_visible_in_catalog(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "BUCKET_BYTES", 50_000)
    warehouse = Warehouse(spark, str(tmp_path), database="in_buckets")
    table = warehouse.silver

    def make_recalls(count, state):
        keys_df = spark.range(count).selectExpr("md5(string(id)) AS recall_number")
        return keys_df.withColumn("state", F.lit(state)).to(table.schema)

    table.replace(make_recalls(20_000, "old"))
    table.upsert(make_recalls(2, "newer"))
    paths_before = table.paths()
    table.upsert(make_recalls(1, "newest"))
    assert len(paths_before) > 5 and len(set(table.paths()) - set(paths_before)) == 1
    assert table.read_around(make_recalls(1, "")).count() < 20_000 / 5

    warehouse.name_silver()
    catalog_df = spark.newSession().table("in_buckets.silver_recalls")
    assert catalog_df.columns == table.schema.names
    assert collect_sorted(catalog_df.groupBy("state").count()) == [
        ("newer", 1),
        ("newest", 1),
        ("old", 19_998),
    ]


def test_latest_version_is_resolved_without_listing_old_versions(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])
    table.replace(spark.createDataFrame([("a", 1)], SCHEMA))
    (manifest,) = (tmp_path / "_published").glob("*.json")
    for version in range(2, 5_001):
        (tmp_path / f"v{version:010d}-old").mkdir()
        manifest.with_name(f"{version:010d}.json").write_text(manifest.read_text())

    exists_calls, real_exists = [], Folder.exists
    monkeypatch.setattr(Folder, "names", lambda *_: pytest.fail("a folder was listed"))
    monkeypatch.setattr(
        Folder, "exists", lambda *args: exists_calls.append(args) or real_exists(*args)
    )
    table.upsert(spark.createDataFrame([("b", 2)], SCHEMA))
    assert (
        collect_sorted(table.read()) == [("a", 1), ("b", 2)] and len(exists_calls) < 50
    )
    assert "/v0000005001-" in table.paths()[0]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_staged_table_is_removed_after_use(spark):
    with staged(spark.range(3)) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingLocationError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_small_file_tuning_restores_config_on_exit(spark):
    original_conf = spark.conf.getAll
    with tuned_for_small_files(spark):
        assert spark.conf.getAll != original_conf
    assert spark.conf.getAll == original_conf


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(5).count) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
