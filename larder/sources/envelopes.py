"""The JSON envelope of a raw batch: ``{"meta": {...}, "results": [record, ...]}``.

A batch written by Spark is split into several envelopes, called pages. Each holds the batch's
``meta`` unchanged, plus ``skip``, the offset of its first record. In a pack, a page begins with
its ``batch_key`` and its ``skip``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.json_text import as_json, mark_strings, parse_json
from larder.functions.values import let
from larder.schema import KEY, LINEAGE, RECORD_FIELDS, record_type

# Parse statuses for a body, and the rejection reason for a record.
OK = "ok"
MALFORMED = "malformed"
NO_RESULTS = "no_results"
MISSING_KEY = "missing_key"

_ENVELOPE_SCHEMA = "meta string, skip string, results array<string>"
_MARKED_ENVELOPE_SCHEMA = "` meta` string, ` results` array<string>"
# Prefixes of JSON strings that could be mistaken for an object once unquoted.
_OBJECT_LIKE_PREFIXES = ('"{', r'"\u007')


def parse_envelopes(objects_df: DataFrame) -> DataFrame:
    """Validate each ``body`` and extract its top-level fields, leaving their contents unparsed.

    Adds ``verdict`` and, where that is ``ok``: ``results`` (the JSON text of each element),
    ``meta`` as JSON text, and ``skip``. An element of unexpected shape cannot affect the others.
    """
    parsed_df = objects_df.withColumn("opened", _parse_envelope(F.col("body")))
    return parsed_df.select("*", "opened.*").drop("opened")


def parse_record(element: Column, schema: str) -> Column:
    """Parse one element of ``results`` with ``schema``; return null if it is not an object."""
    return parse_json(F.when(element.startswith("{"), element), schema)


def serialize_page(
    batch_key: Column, skip: Column, meta: Column, results: Column
) -> Column:
    """Serialize one line of a pack from JSON ``meta`` text and an array of JSON ``results``."""
    header = F.to_json(F.struct(batch_key.alias("batch_key"), skip.alias("skip")))
    prefix = F.rtrim(header, F.lit("}"))
    elements = F.array_join(results, ",", "null")
    return F.format_string('%s,"meta":%s,"results":[%s]}', prefix, meta, elements)


def extract_batch_key(page: Column) -> Column:
    """Extract the ``batch_key`` from a line of a pack without parsing the rest of it."""
    prefix = F.substring_index(page, ',"skip":', 1)
    return parse_json(F.concat(prefix, F.lit("}")), "batch_key string")["batch_key"]


def unpack_records(
    bodies_df: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Flatten the ``batch_key``, ``landing`` and ``body`` of raw batches to one row per record.

    A body without records yields one placeholder row with a null ``pos``, so it can be tracked.
    If it was unreadable, ``verdict`` gives the reason and ``unreadable_body`` holds the raw text.
    """
    body, schema = F.col("body"), record_type(fields)

    def build_result(verdict: Column, skip: Column, records: Column) -> Column:
        unreadable_body = F.when(verdict != OK, body).alias("unreadable_body")
        skip = _first_position(skip).alias("skip")
        return F.struct(
            verdict.alias("verdict"), skip, records.alias("records"), unreadable_body
        )

    def unpack_typed(envelope: Column) -> Column:
        matches_schema = envelope["results"].isNotNull()
        return F.when(
            matches_schema,
            build_result(F.lit(OK), envelope["skip"], envelope["results"]),
        )

    def unpack_raw(envelope: Column) -> Column:
        records = F.transform(
            envelope["results"], lambda element: parse_record(element, schema)
        )
        return build_result(envelope["verdict"], envelope["skip"], records)

    # Most bodies fully match the schema. Only the rest fall back to per-element parsing.
    typed_envelope = _parse_strict_object(body, f"skip bigint, results array<{schema}>")
    parsed = F.coalesce(
        let(typed_envelope, unpack_typed), let(_parse_envelope(body), unpack_raw)
    )
    parsed_df = bodies_df.withColumn("read", parsed).select(
        "batch_key", "landing", "read.*"
    )
    return parsed_df.select(
        "*", F.posexplode_outer("records").alias("index", "record")
    ).select(
        "batch_key",
        "landing",
        (F.col("skip") + F.col("index")).alias("pos"),
        "record.*",
        "verdict",
        "unreadable_body",
    )


def parse_pages(bodies_df: DataFrame) -> DataFrame:
    """``open_envelopes`` for the files and pages of a bronze folder."""
    return parse_envelopes(bodies_df).withColumn("skip", _first_position(F.col("skip")))


def build_quarantine_rows(unpacked_df: DataFrame) -> DataFrame:
    """Build quarantine rows for unreadable bodies and null-key records from ``unpack_records``."""
    is_record = F.col("pos").isNotNull()
    return unpacked_df.filter(
        F.isnull(KEY) & (is_record | (F.col("verdict") != OK))
    ).select(
        *LINEAGE,
        F.when(is_record, MISSING_KEY).otherwise(F.col("verdict")).alias("reason"),
        F.coalesce("unreadable_body", F.to_json(F.struct(*RECORD_FIELDS))).alias(
            "content"
        ),
    )


def as_unpacked(df: DataFrame) -> DataFrame:
    """Conform flat records with ``batch_key`` and ``pos`` to the ``unpack_records`` schema."""
    defaults = {"landing": "", "verdict": OK, "unreadable_body": None}
    return df.withColumns(
        {name: F.lit(value).cast("string") for name, value in defaults.items()}
    )


def _parse_envelope(body: Column) -> Column:
    def build_result(envelope: Column, marked: Column) -> Column:
        is_ok = envelope["results"].isNotNull()
        is_object = _parse_strict_object(body).isNotNull()
        json_results = F.zip_with(envelope["results"], marked[" results"], as_json)
        return F.struct(
            F.when(is_ok, OK)
            .when(is_object, NO_RESULTS)
            .otherwise(MALFORMED)
            .alias("verdict"),
            F.coalesce(json_results, envelope["results"]).alias("results"),
            F.when(is_ok, as_json(envelope["meta"], marked[" meta"])).alias("meta"),
            F.when(is_ok, envelope["skip"].try_cast("bigint")).alias("skip"),
        )

    def disambiguate_strings(envelope: Column) -> Column:
        # Identifying JSON strings costs a second parse, so do it only if some value could be one.
        values = F.array_append(envelope["results"], envelope["meta"])
        may_contain_strings = F.exists(values, lambda value: ~value.startswith("{"))
        for prefix in _OBJECT_LIKE_PREFIXES:
            may_contain_strings |= body.contains(prefix)
        is_ambiguous = envelope["results"].isNotNull() & may_contain_strings
        reparsed = F.when(
            is_ambiguous, parse_json(mark_strings(body), _MARKED_ENVELOPE_SCHEMA)
        )
        return let(reparsed, lambda marked: build_result(envelope, marked))

    return let(_parse_strict_object(body, _ENVELOPE_SCHEMA), disambiguate_strings)


def _first_position(skip: Column) -> Column:
    """Return the start offset: 0 for a delivered file (empty ``landing``), otherwise ``skip``."""
    return F.when(F.col("landing") == "", 0).otherwise(skip)


def _parse_strict_object(body: Column, fields_ddl: str | None = None) -> Column:
    """Parse ``body`` if it is exactly one JSON object matching ``fields_ddl``; else return null.

    Spark's parser stops after the first JSON value. Wrapping the body in an array between two
    sentinels exposes trailing content. The sentinels hold the body's hash, so it cannot forge them.
    """
    element_ddl = ", ".join(filter(None, ["seal string", fields_ddl]))

    def parse_with_sentinels(digest: Column) -> Column:
        def unwrap(parsed: Column) -> Column:
            head, envelope, tail = (F.get(parsed["frame"], index) for index in range(3))
            is_valid = parsed["mismatch"].isNull() & (F.size(parsed["frame"]) == 3)
            return F.when(
                is_valid & (head["seal"] == digest) & (tail["seal"] == digest), envelope
            )

        sentinel = F.concat(F.lit('{"seal":"'), digest, F.lit('"}'))
        frame = [
            F.lit('{"frame":['),
            sentinel,
            F.lit(","),
            body,
            F.lit(","),
            sentinel,
            F.lit("]}"),
        ]
        schema = f"frame array<struct<{element_ddl}>>, mismatch string"
        return let(parse_json(F.concat(*frame), schema), unwrap)

    return let(F.sha2(body, 256), parse_with_sentinels)
