"""Land the response pages captured by earlier fetch runs."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.analytics.fetches import with_run_outcomes
from larder.errors import FetchError, MissingLocationError
from larder.functions.batch_keys import SUFFIX, day_prefix
from larder.functions.fetches import run_day, run_label, run_time
from larder.operators.pages import first_page_meta, pages_with_offsets
from larder.runtime import materialize, tuned_for_small_files
from larder.sources.bronze import RECEIPTS, new_pack_name, read_packs
from larder.sources.envelopes import parse_envelopes
from larder.sources.folders import Folder
from larder.sources.objects import write_objects

log = logging.getLogger(__name__)

# Longer bucket names are hashed because they would not fit in a folder name.
_MAX_NAME_LENGTH = 200


def land_captured_runs(
    runs: DataFrame, pages: DataFrame, destination: str | None, strict: bool = False
) -> DataFrame:
    """Write each complete run as a separate raw batch and return the outcome of every run.

    Each bucket's runs are written as one pack to the bronze folder ``<destination>/bucket=<name>``.
    Regardless of size, a batch has a single key that sorts by day, label and run. ``landed``
    is the record count read back before the packs are published.
    In strict mode, an oversize or failed run raises before anything is written.
    """
    if not destination:
        raise MissingLocationError(
            "No destination is set: give the folder that holds the buckets."
        )
    report = materialize(with_run_outcomes(runs, pages))
    validate_outcomes(report, strict)

    spark = runs.sparkSession
    pack_name = new_pack_name()
    root = Folder(spark, destination)
    complete_runs = report.filter(F.col("outcome") == "landed")
    results = report.select("run_id", "outcome", "declared", "received")
    if complete_runs.isEmpty():
        return results.withColumn("landed", F.lit(0).cast("bigint"))

    lines = (
        _page_lines(complete_runs, pages)
        .withColumn("pack", F.lit(pack_name))
        .hint("rebalance", "bucket")
    )
    lines.write.partitionBy("bucket", "pack").json(
        root.path, "append", ignoreNullFields=False
    )
    with tuned_for_small_files(spark):
        written = read_packs(spark, [f"{root.path}/bucket=*/pack={pack_name}"])
        landed_counts = materialize(_count_records_per_run(written))
    receipt_key = F.concat(
        F.lit("bucket="), _folder_name(), F.lit(f"/{RECEIPTS}{pack_name}.txt")
    )
    receipts = complete_runs.select(
        receipt_key.alias("object_key"), F.lit(pack_name).alias("body")
    ).distinct()
    write_objects(receipts, root)
    return results.join(landed_counts, "run_id", "left").fillna(0, "landed")


def validate_outcomes(report: DataFrame, strict: bool) -> None:
    """Warn about record count mismatches. In strict mode, raise on an oversize or failed run."""
    invalid_runs = report.filter(F.col("outcome").isin("oversize", "failed"))
    if strict and (run := invalid_runs.orderBy("run_id").first()):
        advice = (
            "ask for a smaller date range"
            if run.outcome == "oversize"
            else "fetch it again"
        )
        raise FetchError(
            f"Run {run.run_id} ended as {run.outcome} with {run.received} of {run.declared} "
            f"records: {advice}."
        )
    if mismatch_count := report.filter(F.col("received") != F.col("declared")).count():
        log.warning(
            "%d runs did not receive as many records as the source declared",
            mismatch_count,
        )


def _page_lines(runs: DataFrame, pages: DataFrame) -> DataFrame:
    run_keys = runs.select(
        "run_id", _folder_name().alias("bucket"), _batch_key().alias("batch_key")
    )
    offset_pages = pages_with_offsets(
        pages, run_keys.join(first_page_meta(pages), "run_id")
    )
    meta = F.struct(
        "last_updated", F.struct(F.col("declared").alias("total")).alias("results")
    )
    return offset_pages.filter(F.col("bucket").isNotNull()).select(
        "bucket",
        "batch_key",
        F.col("offset").alias("skip"),
        meta.alias("meta"),
        "results",
    )


def _folder_name() -> Column:
    # Replace "%" with "~" because Spark would escape it again in the partition path.
    name = F.translate(
        F.replace(F.url_encode("bucket"), F.lit("*"), F.lit("%2A")), "%", "~"
    )
    return F.when(F.length(name) <= _MAX_NAME_LENGTH, name).otherwise(
        F.sha2("bucket", 256)
    )


def _batch_key() -> Column:
    name = F.concat(F.lit("recalls_"), F.coalesce(run_label(), run_time()))
    return F.format_string(
        f"%s/%s/%019d/%s{SUFFIX}", day_prefix(run_day()), name, "run_id", name
    )


def _count_records_per_run(pages: DataFrame) -> DataFrame:
    run_id = F.regexp_extract("batch_key", r"/(-?[0-9]+)/[^/]+\z", 1).cast("bigint")
    return (
        parse_envelopes(pages)
        .groupBy(run_id.alias("run_id"))
        .agg(F.sum(F.array_size("results")).alias("landed"))
    )
