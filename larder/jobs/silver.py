"""Load the silver table, which holds one typed, labelled row per recall."""

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from larder.errors import RejectedInputError
from larder.functions.hazard import HAZARDS
from larder.functions.values import nested_literal
from larder.operators.cleaning import clean_records, select_record_fields
from larder.operators.latest import get_latest_records
from larder.operators.merge import merge, prefilter_by_keys, filter_newer_versions
from larder.operators.skew import salted_join
from larder.runtime import materialize, run_concurrently, staged, staged_scan
from larder.schema import DELIVERY_ORDER, KEY
from larder.sources.bronze import BronzeFolder, LandedBatch
from larder.sources.envelopes import as_unpacked, build_quarantine_rows
from larder.sources.warehouse import SILVER, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """Counts of upserted recalls and the table's row count after the merge."""

    unique_recalls: int
    hazard_split: dict[str, int]
    table_rows: int


@dataclass(frozen=True)
class LoadReport:
    """A load's merge report and the ``records`` count for each ``batch_key`` read."""

    merge: MergeReport
    records_per_batch: DataFrame


def merge_recalls(recalls: DataFrame, warehouse: Warehouse) -> MergeReport:
    """Upsert materialized rows into silver, creating it if needed, and register it in the catalog.

    Matching rows are replaced in full and nothing is deleted. The report's metrics are observed
    during the write, so they need no extra scan.
    """
    existing = warehouse.silver.read().withColumn("is_new", F.lit(False))
    updates = recalls.withColumn("is_new", F.lit(True))
    is_new = F.col("is_new")
    merged = merge(existing, updates, [KEY]) if warehouse.silver.exists() else updates
    hazard_aggs = [
        F.count_if(is_new & (F.col("hazard_category") == h)).alias(h) for h in HAZARDS
    ]
    observation = Observation()
    warehouse.silver.replace(
        merged.observe(observation, F.count("*").alias("rows"), *hazard_aggs)
    )
    warehouse.name_silver()

    counts = observation.get
    hazard_counts = {hazard: counts[hazard] for hazard in HAZARDS}
    report = MergeReport(sum(hazard_counts.values()), hazard_counts, counts["rows"])
    log.info("Merged into %s: %s", SILVER, report)
    return report


def screen(unpacked: DataFrame, warehouse: Warehouse, strict: bool = False) -> None:
    """Overwrite the quarantine table with a full scan's unreadable files and records with no key.

    In strict mode, either raises ``RejectedInputError`` before the warehouse is modified.
    """
    warehouse.quarantine.replace(
        _check_rejected_records(build_quarantine_rows(unpacked), strict)
    )


def refresh(
    bronze: BronzeFolder, warehouse: Warehouse, strict: bool = False
) -> LoadReport:
    """Run a full load: validate every raw batch and upsert the latest version of each recall."""
    landed_batches = bronze.landed_batches()
    with staged_scan(exclude_withdrawn_batches(bronze.scan(), warehouse)) as unpacked:
        validate = partial(screen, unpacked, warehouse, strict)
        report = _load(unpacked, warehouse, validate, warehouse.copies_in_force.replace)
    _update_load_watermark(landed_batches, warehouse)
    return report


def load_records(
    copies: DataFrame, warehouse: Warehouse, strict: bool = False
) -> LoadReport:
    """Load flat records with ``batch_key`` and ``pos`` columns in the same way as ``refresh``.

    The input may be a subset of bronze, so the quarantine table is upserted, not overwritten.
    """
    unpacked = as_unpacked(exclude_withdrawn_batches(copies, warehouse))

    def quarantine_missing_keys() -> None:
        with staged(build_quarantine_rows(unpacked).distinct()) as rejected:
            warehouse.quarantine.upsert(_check_rejected_records(rejected, strict))

    return _load(
        unpacked, warehouse, quarantine_missing_keys, warehouse.copies_in_force.upsert
    )


def merge_incremental(
    unpacked: DataFrame, warehouse: Warehouse, strict: bool = False
) -> None:
    """Merge a materialized scan of a few batches, at a cost proportional to their size.

    A record only replaces an older version, so out-of-order or replayed batches produce the same
    table as a full refresh. ``copies_in_force`` is updated last, so the records of an interrupted
    merge are reprocessed on retry.
    """
    unpacked = exclude_withdrawn_batches(unpacked, warehouse)
    warehouse.quarantine.upsert(
        _check_rejected_records(build_quarantine_rows(unpacked), strict)
    )
    updates = get_latest_records(unpacked, DELIVERY_ORDER)
    if warehouse.copies_in_force.exists():
        current_versions = prefilter_by_keys(
            warehouse.copies_in_force.read_around(unpacked), unpacked, KEY
        )
        updates = filter_newer_versions(updates, current_versions, KEY, DELIVERY_ORDER)
    with staged(clean_records(updates)) as recalls:
        warehouse.silver.upsert(recalls)
        warehouse.name_silver()
        warehouse.copies_in_force.upsert(recalls)


def load_batches(
    bronze: BronzeFolder,
    batches: Sequence[LandedBatch],
    warehouse: Warehouse,
    strict: bool = False,
) -> None:
    """Merge the given landed batches without reading the rest of bronze.

    Falls back to a full ``refresh`` if a batch was landed again without a recall it previously
    supplied, because the version to restore could be in any batch.
    """
    with staged_scan(bronze.scan_landed(batches)) as unpacked:
        merge_incremental(unpacked, warehouse, strict)
    landing_by_batch = nested_literal(
        {batch.key: batch.landing for batch in batches}, "map<string, string>"
    )
    is_superseded = F.col("landing") < landing_by_batch[F.col("batch_key")]
    if not warehouse.copies_in_force.read().filter(is_superseded).isEmpty():
        refresh(bronze, warehouse, strict)


def load_new_batches(
    bronze: BronzeFolder, warehouse: Warehouse, strict: bool = False
) -> list[LandedBatch]:
    """Run ``load_batches`` on the batches landed since the last load and return them."""
    watermark = warehouse.progress.current().get("receipt", "")
    pending = [batch for batch in bronze.landed_batches() if batch.receipt > watermark]
    load_batches(bronze, pending, warehouse, strict)
    _update_load_watermark(pending, warehouse)
    return pending


def exclude_withdrawn_batches(copies: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Filter out rows from batches that were withdrawn from the warehouse."""
    if not warehouse.withdrawn_batches.exists():
        return copies
    withdrawn = warehouse.withdrawn_batches.read()
    return salted_join(
        copies, withdrawn, ["batch_key"], spread_by="pos", how="left_anti"
    )


def _load(
    unpacked: DataFrame,
    warehouse: Warehouse,
    validate: Callable[[], None],
    save_current_versions: Callable[[DataFrame], None],
) -> LoadReport:
    batch_counts = unpacked.groupBy("batch_key").agg(F.count("pos").alias("records"))
    latest = clean_records(
        get_latest_records(
            select_record_fields(unpacked, DELIVERY_ORDER), DELIVERY_ORDER
        )
    )
    with ExitStack() as stack:
        _, records_per_batch, recalls = run_concurrently(
            warehouse.spark,
            validate,
            partial(materialize, batch_counts),
            partial(stack.enter_context, staged(latest)),
        )
        report = merge_recalls(recalls, warehouse)
        save_current_versions(recalls)
    return LoadReport(report, records_per_batch)


def _update_load_watermark(
    batches: Sequence[LandedBatch], warehouse: Warehouse
) -> None:
    if batches:
        warehouse.progress.publish(receipt=max(batch.receipt for batch in batches))


def _check_rejected_records(rejected: DataFrame, strict: bool) -> DataFrame:
    if strict and (row := rejected.select("batch_key", "pos", "reason").first()):
        location = (
            row.batch_key if row.pos is None else f"{row.batch_key}, record {row.pos}"
        )
        raise RejectedInputError(f"Strict load stopped at {location}: {row.reason}")
    return rejected
