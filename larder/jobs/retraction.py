"""Roll back bad batches, which a merge alone cannot do."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.jobs.gold import publish
from larder.jobs.silver import exclude_withdrawn_batches
from larder.operators.cleaning import clean_records, select_record_fields
from larder.operators.latest import get_latest_records
from larder.operators.merge import anti_join_on_key
from larder.operators.skew import salted_join
from larder.runtime import materialize
from larder.schema import DELIVERY_ORDER, KEY
from larder.sources.versioned import VersionedTable
from larder.sources.warehouse import Warehouse


def retract(
    batches: DataFrame, raw_records: DataFrame, warehouse: Warehouse, today: date
) -> DataFrame:
    """Permanently withdraw each ``batch_key`` and repair the silver and gold tables.

    ``raw_records`` is a scan of all batches. A recall whose current version came from a withdrawn
    batch is ``restored`` to its latest remaining version, or ``removed`` if there is none. Returns
    these recalls. No raw data is deleted, but later loads skip the withdrawn batches.
    ``copies_in_force`` is repaired last, so a rerun completes an interrupted retraction and is a
    no-op after a finished one.
    """
    warehouse.stored_silver()
    withdrawn_table = warehouse.withdrawn_batches
    withdrawn_table.replace(
        withdrawn_table.read().unionByName(batches.select("batch_key")).distinct()
    )

    current_versions = warehouse.copies_in_force.read()
    withdrawn = salted_join(
        current_versions, withdrawn_table.read(), ["batch_key"], KEY, "left_semi"
    )
    affected = materialize(
        withdrawn.select(KEY, F.col("batch_key").alias("withdrawn_batch"))
    )
    remaining = exclude_withdrawn_batches(
        select_record_fields(raw_records, DELIVERY_ORDER), warehouse
    )
    candidates = salted_join(remaining, affected.select(KEY), [KEY], "pos", "left_semi")
    restored = materialize(
        clean_records(get_latest_records(candidates, DELIVERY_ORDER))
    )

    def repair_table(table: VersionedTable) -> None:
        if not affected.isEmpty():
            unaffected = anti_join_on_key(table.read(), affected, [KEY])
            table.replace(unaffected.unionByName(restored.select(unaffected.columns)))

    repair_table(warehouse.silver)
    warehouse.name_silver()
    publish(warehouse.stored_silver(), warehouse, today)
    repair_table(warehouse.copies_in_force)

    action = F.when(F.col("batch_key").isNull(), "removed").otherwise("restored")
    return affected.join(restored, KEY, "left").select(
        *warehouse.silver.schema.names,
        action.alias("action"),
        "withdrawn_batch",
        F.col("batch_key").alias("restored_batch"),
    )
