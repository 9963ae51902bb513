"""The bronze folder: raw JSON batches, kept exactly as the source sent them.

A batch is stored in one of three ways, and readers see no difference between them:

- *delivered* by another program, as the single file ``<root>/<batch key>``;
- *packed* with many others into large JSON Lines files, whose pages name their batch,
  in ``<root>/pack=<landing>/``;
- *landed* on its own, as JSON Lines files of pages that many tasks write at once,
  in ``<root>/bronze/landed/<landing>/ingest_date=<day>/label=<label>/``.

What Spark writes counts only once it has a receipt in ``<root>/bronze/receipts/``. From then on it
takes the place of any batch with the same key that was written the same way before, or in a way
listed above it. So a stopped landing is invisible, and replacing a batch destroys nothing.
"""

import json
import logging
import re
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.errors import MissingLocationError
from larder.functions.batch_keys import (
    PREFIX,
    SUFFIX,
    batch_key,
    is_batch,
    path_to_key,
    key_to_path,
)
from larder.functions.dates import resolve_utc_now
from larder.functions.values import collect_in_order, nested_literal
from larder.operators.numbering import with_position
from larder.operators.pages import PAGE_SIZE
from larder.operators.skew import salted_join
from larder.runtime import materialize
from larder.schema import LINEAGE, SOURCE_FIELDS
from larder.sources import objects
from larder.sources.envelopes import extract_batch_key, unpack_records
from larder.sources.folders import Folder

log = logging.getLogger(__name__)

RECEIPTS = "bronze/receipts/"

_LANDINGS = "bronze/landed"
_RECEIPT_NAME = r"(v[\w-]+)\.([\w-]+)\.([\w-]+)\.txt"
_PACK_RECEIPT_NAME = r"p[\w-]+\.txt"
_LANDED_FOLDER = r"([^/]+)/ingest_date=([^/]+)/label=([^/]+)"


@dataclass(frozen=True)
class LandedBatch:
    """Identifies a single batch within a landing."""

    landing: str
    ingest_date: str
    label: str

    @classmethod
    def of_receipt(cls, name: str) -> "LandedBatch":
        """Parse a ``receipt`` file name into the batch it publishes."""
        return cls(*re.fullmatch(_RECEIPT_NAME, name).groups())

    @property
    def receipt(self) -> str:
        """The file name of the batch's commit marker. Later landings sort after earlier ones."""
        return f"{self.landing}.{self.ingest_date}.{self.label}.txt"

    @property
    def key(self) -> str:
        """The batch key exposed to readers."""
        return (
            f"{PREFIX}{self.ingest_date.replace('-', '/')}/recalls_{self.label}{SUFFIX}"
        )

    @property
    def folder(self) -> str:
        """The batch's partition path, relative to the landings folder."""
        return f"{self.landing}/ingest_date={self.ingest_date}/label={self.label}"


def new_pack_name() -> str:
    """Generate a pack name that sorts after those of earlier packs."""
    return f"p{resolve_utc_now(None):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def read_packs(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read ``batch_key``, ``landing`` and ``body`` for every page in the given pack folders."""
    return spark.read.text(list(paths), recursiveFileLookup=True).select(
        extract_batch_key(F.col("value")).alias("batch_key"),
        F.regexp_extract("_metadata.file_path", r"/pack=([^/]+)/[^/]+\z", 1).alias(
            "landing"
        ),
        F.col("value").alias("body"),
    )


class BronzeFolder:
    """Lists, reads and lands the raw batches under ``root``."""

    def __init__(self, spark: SparkSession, root: str | None):
        if not root:
            raise MissingLocationError(
                "No bronze folder is set: give the path or URI of a bucket."
            )
        self.spark = spark
        self.root = Folder(spark, root)
        self._receipts = Folder(spark, f"{self.root.path}/{RECEIPTS}")

    def restore(self, archive_df: DataFrame) -> None:
        """Restore the batch files from a bucket archive of ``object_key`` and ``body`` rows."""
        key = F.col("object_key")
        batches_df = archive_df.filter(is_batch(key)).withColumn(
            "object_key", key_to_path(key)
        )
        objects.write_objects(batches_df, self.root)

    def landed_batches(self) -> list[LandedBatch]:
        """Return the latest published landed batch for each key (a few per ingest date)."""
        return list({batch.key: batch for batch in self._ever_landed()}.values())

    def obsolete(self) -> list[str]:
        """Return the paths of superseded landed batches, which a retention policy may expire."""
        return sorted(
            self._paths(set(self._ever_landed()) - set(self.landed_batches()))
        )

    def listing(self) -> DataFrame:
        """List ``object_key`` and ``size_bytes`` for every batch that a load reads.

        No file is opened, except to find the batches inside packs.
        """
        landed = self.landed_batches()
        files_df = materialize(self._listed()).withColumn(
            "body", F.lit(None).cast("string")
        )
        sizes_df = self._files_and_packs(files_df, self._packs(), landed).drop("body")
        if landed:
            reader = self.spark.read.option("recursiveFileLookup", True)
            parts_df = reader.load(self._paths(landed), "binaryFile")
            sizes_df = sizes_df.union(
                parts_df.select(_batch_key_from_path(), _extract_path_part(1), "length")
            )
        by_batch = sizes_df.groupBy(F.col("batch_key").alias("object_key"))
        return by_batch.agg(F.sum("size_bytes").alias("size_bytes"))

    def bodies(self) -> DataFrame:
        """Read ``batch_key``, ``landing`` and ``body`` for each active delivered file and page."""
        self.require_root()
        landed = self.landed_batches()
        delivered_df = objects.read_all_objects(self.root, PREFIX, SUFFIX)
        return self._bodies(delivered_df, self._packs(), landed, landed)

    def scan(self) -> DataFrame:
        """Read all batches via ``unpack_records``; files without records yield a placeholder."""
        return unpack_records(self.bodies())

    def scan_landed(self, batches: Sequence[LandedBatch]) -> DataFrame:
        """Like ``scan``, but read only the given landed batches."""
        return unpack_records(self._pages(batches))

    def read_landed(
        self, batches: Sequence[LandedBatch], fields: Sequence[str] = SOURCE_FIELDS
    ) -> DataFrame:
        """Read ``batch_key``, ``pos`` and ``fields`` of each record in the given landed batches."""
        return unpack_records(self._pages(batches), fields).select(*LINEAGE, *fields)

    def arrivals(self) -> DataFrame:
        """List ``object_key`` and ``size_bytes`` for the delivered files and receipts so far."""
        self.require_root()
        names = self._receipts.names(f"{_RECEIPT_NAME}|{_PACK_RECEIPT_NAME}")
        # A receipt's name encodes all of its metadata, so the file is never read.
        entries = [
            {"object_key": f"{RECEIPTS}{name}", "size_bytes": 0} for name in names
        ]
        entry_rows = F.inline(
            nested_literal(entries, f"array<struct<{objects.LISTING_SCHEMA}>>")
        )
        receipts_df = self.spark.range(1, numPartitions=1).select(entry_rows)
        return (
            self._listed().filter(objects.is_regular_object()).unionByName(receipts_df)
        )

    def unannounced(self) -> DataFrame:
        """Read the empty and hidden delivered files that ``arrivals`` excludes."""
        return objects.read_irregular_objects(self.root, PREFIX, SUFFIX)

    def scan_announced(self, arrivals_df: DataFrame) -> DataFrame:
        """Like ``scan``, for materialized rows of ``arrivals``. Skips files deleted since."""
        is_receipt = F.col("object_key").startswith(RECEIPTS)
        receipts_df = arrivals_df.filter(is_receipt).select(
            F.substring_index("object_key", "/", -1)
        )
        files_df = objects.read_objects(
            arrivals_df.filter(~is_receipt), self.root, missing_ok=True
        )
        return self.scan_arrived(files_df, {name for (name,) in receipts_df.collect()})

    def scan_arrived(
        self, files_df: DataFrame, receipts: Collection[str] = ()
    ) -> DataFrame:
        """Like ``scan``, for delivered files with a ``body`` and batches named by ``receipts``."""
        landed = self.landed_batches()
        new_packs = [pack for pack in self._packs() if f"{pack}.txt" in receipts]
        new_batches = [batch for batch in landed if batch.receipt in receipts]
        return unpack_records(self._bodies(files_df, new_packs, new_batches, landed))

    def land(
        self,
        records: DataFrame,
        order: str,
        label: Column,
        ingest_date: date,
        meta: Mapping | None = None,
    ) -> list[LandedBatch]:
        """Write ``records`` as one batch per value of ``label``, in one job, and publish them.

        Every column except ``order``, which must be unique, is stored unchanged, as is the
        source's ``meta``. By default, a batch's meta holds only its record count. Empty input
        writes nothing. Labels appear in file names, so they must have low cardinality and contain
        only letters, digits, underscores and hyphens.
        """
        record = F.struct("*").dropFields(order)
        labelled_df = records.select(
            label.alias("label"), order, record.alias("record")
        )
        counts = dict(labelled_df.groupBy("label").count().collect())
        if not counts:
            return []
        if invalid := [
            name for name in counts if not re.fullmatch(r"[\w-]+", name or "", re.ASCII)
        ]:
            raise ValueError(
                f"Batch labels hold only letters, digits, '_' and '-': got {invalid}"
            )

        version = (
            max((int(batch.landing[1:11]) for batch in self._ever_landed()), default=0)
            + 1
        )
        landing = f"v{version:010d}-{uuid.uuid4().hex[:8]}"
        pages_df = _paginate(labelled_df, order, counts, meta)
        self.write_pages(
            pages_df.withColumn("ingest_date", F.lit(ingest_date)), landing
        )
        batches = [
            LandedBatch(landing, ingest_date.isoformat(), name)
            for name in sorted(counts)
        ]
        for batch in batches:
            self.publish(batch)
            log.info("Landed %d records as %s", counts[batch.label], batch.key)
        return batches

    def write_pages(self, pages: DataFrame, landing: str) -> None:
        """Stage a landing by writing its envelopes without publishing them."""
        envelopes_df = pages.withColumn("meta", F.parse_json("meta"))
        envelopes_df.write.partitionBy("ingest_date", "label").json(
            f"{self.root.path}/{_LANDINGS}/{landing}", ignoreNullFields=False
        )

    def publish(self, batch: LandedBatch) -> None:
        """Commit a staged batch by writing its receipt, making it visible to readers."""
        self._receipts.write_note(
            batch.receipt, f"{batch.key} is in {_LANDINGS}/{batch.folder}\n"
        )

    def pack_path(self, pack: str) -> str:
        """Return the path of the folder that holds a pack's pages."""
        return f"{self.root.path}/pack={pack}"

    def publish_pack(self, pack: str) -> None:
        """Atomically make all batches of a staged pack visible to readers."""
        self._receipts.write_note(f"{pack}.txt", pack)

    def require_root(self) -> None:
        """Raise if the root does not exist, so that a wrong path is not treated as empty."""
        if not self.root.exists():
            raise MissingLocationError(
                f"There is no bronze folder at {self.root.path}."
            )

    def _ever_landed(self) -> list[LandedBatch]:
        return [
            LandedBatch.of_receipt(name) for name in self._receipts.names(_RECEIPT_NAME)
        ]

    def _packs(self) -> list[str]:
        return [
            name.removesuffix(".txt")
            for name in self._receipts.names(_PACK_RECEIPT_NAME)
        ]

    def _listed(self) -> DataFrame:
        return objects.list_objects(self.root, PREFIX, SUFFIX)

    def _paths(self, batches: Iterable[LandedBatch]) -> list[str]:
        return [f"{self.root.path}/{_LANDINGS}/{batch.folder}" for batch in batches]

    def _pages(self, batches: Sequence[LandedBatch]) -> DataFrame:
        return self.spark.read.text(
            self._paths(batches), recursiveFileLookup=True
        ).select(
            _batch_key_from_path().alias("batch_key"),
            _extract_path_part(1).alias("landing"),
            F.col("value").alias("body"),
        )

    def _bodies(
        self,
        files_df: DataFrame,
        packs: Collection[str],
        batches: Sequence[LandedBatch],
        all_landed: Sequence[LandedBatch],
    ) -> DataFrame:
        bodies_df = self._files_and_packs(files_df, packs, all_landed).drop(
            "size_bytes"
        )
        return bodies_df.unionByName(self._pages(batches)) if batches else bodies_df

    def _files_and_packs(
        self,
        files_df: DataFrame,
        packs: Collection[str],
        all_landed: Sequence[LandedBatch],
    ) -> DataFrame:
        """Union the delivered files with the pages of ``packs``, excluding superseded batches."""
        key = path_to_key(F.col("object_key")).alias("batch_key")
        no_landing = F.lit("").alias("landing")
        df = files_df.select(key, no_landing, "body", "size_bytes")
        if not packs and not all_landed:
            return df

        entries = [
            {"batch_key": batch.key, "landing": batch.landing} for batch in all_landed
        ]
        entry_rows = F.inline(
            nested_literal(entries, "array<struct<batch_key string, landing string>>")
        )
        versions_df = self.spark.range(1, numPartitions=1).select(entry_rows)
        if packs:
            pages_df = read_packs(self.spark, [self.pack_path(pack) for pack in packs])
            df = df.unionByName(
                pages_df.withColumn("size_bytes", F.octet_length("body") + 1)
            )
        # Finding a pack's keys needs a scan, and the oldest pack supersedes only delivered files.
        packs_to_scan = sorted(packs)[1:] if packs and files_df.isEmpty() else packs
        if packs_to_scan:
            pages_df = read_packs(
                self.spark, [self.pack_path(pack) for pack in packs_to_scan]
            )
            versions_df = versions_df.unionByName(pages_df.drop("body"))
        latest_df = versions_df.groupBy("batch_key").agg(
            F.max("landing").alias("latest")
        )
        latest_df = materialize(latest_df) if packs_to_scan else latest_df
        joined_df = salted_join(df, latest_df, ["batch_key"], "size_bytes", "left")
        return joined_df.filter(
            F.col("landing") >= F.coalesce("latest", F.lit(""))
        ).drop("latest")


def _paginate(
    labelled_df: DataFrame, order: str, counts: dict[str, int], meta: Mapping | None
) -> DataFrame:
    """Group records into one row per page, with ``results``, ``skip`` and the batch's ``meta``."""
    pages_df = (
        with_position(labelled_df, ["label"], order, sum(counts.values()))
        .groupBy("label", "slice", F.floor(F.col("offset") / PAGE_SIZE))
        .agg(
            F.min("offset").alias("skip"),
            collect_in_order("record", "offset").alias("results"),
        )
    )
    meta_by_label = {
        label: json.dumps({"results": {"total": total}} if meta is None else meta)
        for label, total in counts.items()
    }
    batch_meta = nested_literal(meta_by_label, "map<string, string>")[F.col("label")]
    return pages_df.select("label", batch_meta.alias("meta"), "skip", "results")


def _batch_key_from_path() -> Column:
    return batch_key(_extract_path_part(2), _extract_path_part(3))


def _extract_path_part(group: int) -> Column:
    return F.regexp_extract("_metadata.file_path", rf"/{_LANDED_FOLDER}/[^/]+\z", group)
