from larder.cli import main
from larder.sources.warehouse import Warehouse
from tests.support import make_envelope, collect_sorted, write_files


def test_fresh_install_end_to_end(spark, data_root, tmp_path, capsys):
    feed_args = ["--feed", str(data_root / "sf0.001" / "recall_feed.parquet")]
    bronze_args = ["--bronze", str(tmp_path / "bucket")]
    warehouse_args = ["--warehouse", str(tmp_path / "tables")]
    now_args = ["--now", "2026-10-08T12:00"]

    assert main(["check", *warehouse_args], spark) == 1
    assert main(["backfill", *feed_args, *bronze_args, *now_args], spark) == 0
    assert (
        main(["daily", *feed_args, *bronze_args, *warehouse_args, *now_args], spark)
        == 0
    )
    assert "duplicate_keys" in capsys.readouterr().out
    assert (
        main(
            ["land", *feed_args, *bronze_args, *now_args, "--report-date", "20260923"],
            spark,
        )
        == 0
    )
    assert main(["refresh", *bronze_args, *warehouse_args], spark) == 0
    assert (
        main(["publish", *warehouse_args, *now_args, "--database", "dashboard"], spark)
        == 0
    )
    assert "recalls_by_hazard" in capsys.readouterr().out
    assert spark.newSession().table("dashboard.recalls_by_firm").count() == 20
    assert main(["land", *feed_args, *bronze_args, *now_args], spark) == 0
    assert main(["obsolete", *bronze_args, *warehouse_args], spark) == 0
    assert [path.split("/")[-2] for path in capsys.readouterr().out.split()] == [
        "ingest_date=2026-10-08",
        "silver_recalls",
        "quarantine",
        "copies_in_force",
        "gold",
    ]

    assert (
        main(["stream", *bronze_args, "--warehouse", str(tmp_path / "live")], spark)
        == 0
    )
    batch_warehouse, stream_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("tables", "live")
    )
    assert (
        collect_sorted(batch_warehouse.stored_silver())
        == collect_sorted(stream_warehouse.stored_silver())
        != []
    )


def test_stream_and_refresh_can_be_interleaved(spark, tmp_path):
    path_args = [
        "--bronze",
        str(tmp_path / "bucket"),
        "--warehouse",
        str(tmp_path / "tables"),
    ]
    assert main(["stream", *path_args], spark) == 1

    write_files(tmp_path / "bucket", {"bronze/food/d.json": make_envelope()})
    steps = [("a", "stream", "a"), ("d", "refresh", "d"), ("c", "stream", "d")]
    for name, command, expected_state in [*steps, ("e/_hidden", "stream", "e/_hidden")]:
        batch = make_envelope({"recall_number": "F-1", "state": name})
        write_files(tmp_path / "bucket", {f"bronze/food/{name}.json": batch})
        assert main([command, *path_args], spark) == 0
        assert collect_sorted(
            Warehouse(spark, path_args[-1]).stored_silver(), "state"
        ) == [(expected_state,)]


def test_rejects_malformed_date_before_reading_feed(spark, tmp_path, caplog):
    missing_path_args = [
        "--feed",
        str(tmp_path / "nowhere"),
        "--bronze",
        str(tmp_path / "bucket"),
    ]
    assert main(["land", *missing_path_args, "--report-date", "2026-09-23"], spark) == 1
    assert "yyyyMMdd" in caplog.text and not list(tmp_path.iterdir())


def test_named_query_writes_parquet_output(spark, sample_dir, tmp_path):
    output = str(tmp_path / "result")
    assert (
        main(
            ["query", "recalls_by_firm", "--data", sample_dir, "--output", output],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(output).count() == 20
