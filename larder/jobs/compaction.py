"""Landing the many small raw batches of one bronze folder again, in few large files of another."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.errors import CompactionError
from larder.operators.pages import PAGE_SIZE
from larder.operators.skew import salted_join
from larder.runtime import materialize, staged_scan
from larder.schema import LINEAGE, QUARANTINE_SCHEMA
from larder.sources.bronze import BronzeFolder, new_pack_name, read_packs
from larder.sources.envelopes import OK, parse_pages, serialize_page
from larder.sources.versioned import KeyedTable

log = logging.getLogger(__name__)


def compact(source: BronzeFolder, target: BronzeFolder) -> None:
    """Compact readable batches missing from ``target``, preserving keys, metadata and all elements.

    Unreadable files go to the target's quarantine table, and the source is not modified. The pack
    is published only after every batch is read back and its record count verified, so an
    interrupted run exposes no batches and repeating a completed run is a no-op. The target file
    size is ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    bodies = source.bodies()
    if target.root.exists():
        existing_keys = materialize(
            target.listing().select(F.col("object_key").alias("batch_key"))
        )
        bodies = salted_join(
            bodies, existing_keys, ["batch_key"], spread_by="body", how="left_anti"
        )
    is_readable = F.col("verdict") == OK
    parsed = parse_pages(bodies).withColumn("body", F.when(~is_readable, F.col("body")))

    with staged_scan(_with_record_count(parsed)) as envelopes:
        null_pos = F.lit(None).cast("bigint")
        rejected = envelopes.filter(~is_readable).select(
            "batch_key", null_pos, "verdict", "body"
        )
        quarantine = get_quarantine_table(target)
        quarantine.upsert(rejected.toDF(*quarantine.schema.names))

        readable = envelopes.filter(is_readable)
        pack_name = new_pack_name()
        if readable.isEmpty():
            return
        path = target.pack_path(pack_name)
        _page_lines(readable).hint("rebalance").write.text(path)
        written = _with_record_count(parse_pages(read_packs(target.spark, [path])))
        _require_equal_counts(readable, written)
    target.publish_pack(pack_name)
    log.info("Packed the batches of %s into %s", source.root.path, path)


def get_quarantine_table(bronze: BronzeFolder) -> KeyedTable:
    """Return the table of files rejected by compactions into ``bronze``, with reason and body."""
    return KeyedTable(
        bronze.spark, f"{bronze.root.path}/quarantine", QUARANTINE_SCHEMA, LINEAGE
    )


def _page_lines(envelopes: DataFrame) -> DataFrame:
    def serialize_page_at(offset: Column) -> Column:
        elements = F.slice("results", offset + 1, PAGE_SIZE)
        return serialize_page(
            F.col("batch_key"), F.col("skip") + offset, F.col("meta"), elements
        )

    offsets = F.sequence(
        F.lit(0), F.greatest(F.size("results") - 1, F.lit(0)), F.lit(PAGE_SIZE)
    )
    return envelopes.select(F.explode(F.transform(offsets, serialize_page_at)))


def _with_record_count(envelopes: DataFrame) -> DataFrame:
    """Add a ``records`` count so a stored table can be counted without scanning ``results``."""
    return envelopes.withColumn("records", F.array_size("results"))


def _require_equal_counts(read: DataFrame, written: DataFrame) -> None:
    def count_per_batch(envelopes: DataFrame, count_col: str) -> DataFrame:
        return envelopes.groupBy("batch_key").agg(F.sum("records").alias(count_col))

    counts = count_per_batch(read, "read").join(
        count_per_batch(written, "written"), "batch_key", "full"
    )
    if mismatch := counts.filter(~F.col("read").eqNullSafe(F.col("written"))).first():
        raise CompactionError(
            f"{mismatch.batch_key} has {mismatch.read} records; {mismatch.written} were packed"
        )
