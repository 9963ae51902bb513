"""Compare the JSON reader with Python's parser on synthetic and corrupted payloads."""

import json

from pyspark.sql import functions as F
from larder.functions.json_text import extract_integer, extract_value
from larder.schema import KEY
from larder.sources.envelopes import (
    MALFORMED,
    NO_RESULTS,
    OK,
    parse_envelopes,
    unpack_records,
)
from tests.support import sort_nulls_first, collect_sorted, write_files

BODY = json.dumps(
    {
        "meta": {"results": {"total": 12}},
        "results": [
            {KEY: 'F "1"', "lots": [1.5, {"a": None}]},
            {KEY: 7, "open": True},
            {},
        ],
    }
)


def expected_parse_result(body):
    try:
        parsed = json.loads(body, parse_float=str)
    except ValueError:
        return MALFORMED, None, None
    if not isinstance(parsed, dict):
        return MALFORMED, None, None
    if not isinstance(parsed.get("results"), list):
        return NO_RESULTS, None, None
    recall_numbers = [
        item.get(KEY) if isinstance(item, dict) else None for item in parsed["results"]
    ]
    total = parsed.get("meta", {}).get("results", {}).get("total")
    number_strings = [
        None if number is None else str(number) for number in recall_numbers
    ]
    return OK, number_strings, total if isinstance(total, int) else None


def test_parser_matches_python_on_truncations_deletions_and_insertions(spark):
    bodies = set()
    for i in range(len(BODY) + 1):
        head, tail = BODY[:i], BODY[i:]
        bodies |= {head, tail, head + tail[1:]}
        bodies |= {head + char + tail for char in '{}[]",:\\0.\n '}

    objects_df = spark.createDataFrame([(body,) for body in bodies], "body string")
    recall_numbers = F.transform("results", lambda element: extract_value(element, KEY))
    declared_total = extract_integer(F.col("meta"), "results", "total")
    parsed_rows = (
        parse_envelopes(objects_df)
        .select("body", "verdict", recall_numbers, declared_total)
        .collect()
    )
    assert {row.verdict for row in parsed_rows} == {OK, NO_RESULTS, MALFORMED}
    assert [
        row for row in parsed_rows if row[1:] != expected_parse_result(row.body)
    ] == []

    files_df = objects_df.select(
        "body", F.col("body").alias("batch_key"), F.lit("").alias("landing")
    )
    assert collect_sorted(
        unpack_records(files_df), "batch_key", "pos", KEY, "verdict"
    ) == sort_nulls_first(
        (body, pos, number, verdict)
        for body, verdict, recall_numbers, _ in parsed_rows
        for pos, number in list(enumerate(recall_numbers or [])) or [(None, None)]
    )


def test_invalid_element_does_not_affect_other_records(tmp_path, bronze):
    elements = [
        '{"recall_number": "first", "recall_number": "A", "lot": {"a": 1, "a": 2}}',
        "5",
        json.dumps('{"recall_number": "TEXT"}'),
        r'"\u007b\"recall_number\": \"TEXT\"}"',
        '{"recall_number": 1234567890123456789012345678901234567890}',
    ]
    files = {
        "bronze/food/a.json": f'{{"results": [{", ".join(elements)}]}}',
        "bronze/food/b.json": f'{{"results": [{elements[3]}]}}',
    }
    write_files(tmp_path / "bucket", files)
    assert [
        number for *_, number in collect_sorted(bronze.scan(), "batch_key", "pos", KEY)
    ] == [
        *("A", None, None, None, "1234567890" * 4),
        None,
    ]


def test_large_file_with_non_object_element_preserves_all_records(tmp_path, bronze):
    record = json.dumps({KEY: "F", "code_info": "x" * 1_020})
    body = f'{{"results": [5, {",".join([record] * 140_000)}]}}'
    assert len(body) > 147_000_000
    write_files(tmp_path / "bucket", {"bronze/food/huge.json": body})
    assert collect_sorted(bronze.scan().groupBy(KEY).count()) == [
        (None, 1),
        ("F", 140_000),
    ]
