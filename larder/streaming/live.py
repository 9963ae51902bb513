"""Shared query runner and materialization helpers for streaming jobs."""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock
from time import monotonic

from pyspark.sql import DataFrame

from larder.operators.skew import salted_join
from larder.runtime import staged, trigger_seconds, tuned_for_small_files
from larder.sources.versioned import KeyedTable

log = logging.getLogger(__name__)

SWEEP_INTERVAL_SECONDS = 3600
# Caps the trigger interval so that newly discovered input does not wait another full interval.
POLL_INTERVAL_SECONDS = 10


@dataclass(frozen=True)
class StreamingTable:
    """A streaming DataFrame, its idempotent micro-batch writer, and a reader for the result.

    Progress is tracked in ``checkpoint``. When restarted with the same directories, the query
    resumes with the unprocessed input and replays any interrupted micro-batch.
    ``sweep`` ingests input that the stream cannot see. It runs at startup and then hourly, never
    concurrently with a micro-batch. ``announce`` discovers new input for a stream that does not
    list its own. It runs at startup and then at every interval.
    """

    updates: DataFrame
    store: Callable[[DataFrame, int], object]
    read: Callable[[], DataFrame]
    checkpoint: str
    sweep: Callable[[], object] = lambda: None
    announce: Callable[[], object] | None = None

    def keep_current(self, interval: str = "1 minute") -> None:
        """Poll for new input at the given interval until the query stops or fails."""
        if self.announce:
            seconds = trigger_seconds(self.updates.sparkSession, interval)
            self._run(
                seconds, processingTime=f"{min(seconds, POLL_INTERVAL_SECONDS)} seconds"
            )
        else:
            self._run(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the table."""
        self._run(availableNow=True)
        return self.read()

    def _run(
        self, discovery_seconds: float = math.inf, **trigger_options: object
    ) -> None:
        write_lock = Lock()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with write_lock:
                self.store(batch_df, batch_id)
            log.info("Stored arrival %d of %s", batch_id, self.checkpoint)

        self.sweep()
        if self.announce:
            self.announce()
        writer = self.updates.writeStream.outputMode("update").foreachBatch(write_batch)
        with tuned_for_small_files(self.updates.sparkSession):
            query = writer.trigger(**trigger_options).start(
                checkpointLocation=self.checkpoint
            )
            next_sweep, next_discovery = (
                monotonic() + SWEEP_INTERVAL_SECONDS,
                monotonic() + discovery_seconds,
            )
            try:
                while not query.awaitTermination(
                    max(min(next_sweep, next_discovery) - monotonic(), 1)
                ):
                    if monotonic() >= next_discovery:
                        next_discovery = monotonic() + discovery_seconds
                        self.announce()
                    if monotonic() >= next_sweep:
                        with write_lock:
                            self.sweep()
                        next_sweep = monotonic() + SWEEP_INTERVAL_SECONDS
            finally:
                query.stop()


def materialize_aggregate(
    agg_df: DataFrame, key_cols: Sequence[str], folder: str
) -> StreamingTable:
    """Materialize a streaming aggregate, upserting only the keys that each micro-batch updates."""
    table = KeyedTable(agg_df.sparkSession, f"{folder}/table", agg_df.schema, key_cols)
    return StreamingTable(
        agg_df,
        lambda batch_df, _: _upsert(table, batch_df),
        table.read,
        f"{folder}/checkpoint",
    )


def materialize_rollup(
    partials_df: DataFrame,
    group_col: str,
    subgroup_col: str,
    rollup_fn: Callable[[DataFrame], DataFrame],
    folder: str,
) -> StreamingTable:
    """Roll up a streaming aggregate keyed by ``group_col`` and ``subgroup_col`` to ``group_col``.

    Spark cannot chain streaming aggregations without a watermark, so the partial aggregates are
    stored in a table. After each micro-batch, ``rollup_fn`` recomputes the affected groups from it.
    """
    spark = partials_df.sparkSession
    partials_table = KeyedTable(
        spark, f"{folder}/parts", partials_df.schema, [group_col, subgroup_col]
    )
    rollup_table = KeyedTable(
        spark, f"{folder}/table", rollup_fn(partials_table.read()).schema, [group_col]
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with staged(batch_df) as staged_df:
            partials_table.upsert(staged_df)
            groups_df = staged_df.select(group_col).distinct()
            affected_df = salted_join(
                partials_table.read(), groups_df, [group_col], subgroup_col, "left_semi"
            )
            _upsert(rollup_table, rollup_fn(affected_df))

    return StreamingTable(
        partials_df, write_batch, rollup_table.read, f"{folder}/checkpoint"
    )


def _upsert(table: KeyedTable, updates_df: DataFrame) -> None:
    with staged(updates_df) as staged_df:
        table.upsert(staged_df)
