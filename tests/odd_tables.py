"""Small input tables that consist mostly of edge cases.

All names, texts and corrupted files in this module are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone

from tests.support import make_envelope, make_batch_key

KEYS = [None, "", "N/A", "N/A", "N/A", "N/A", "n/a", "F-1 ", "é", "￿", "😀"]
BAD_DATES = [
    *(
        None,
        "",
        "20260230",
        "2026-09-30",
        " 20260930",
        "20260930\n",
        "2026093",
        "202609300",
    ),
    *("00000101", "２０２６０９３０", "20261301", "+0260930", "19000229"),
]
BOUNDARY_DATES = [
    *(date(219, 4, 12), date(1582, 10, 10), date(2003, 12, 31), date(2004, 1, 1)),
    *(date(2020, 2, 29), date(2024, 12, 31), date(2026, 1, 1), date(2026, 9, 9)),
    *(date(2026, 9, 23), date(2026, 9, 24), date(2026, 9, 30), date(2026, 10, 7)),
    *(date(2026, 10, 8), date(2026, 10, 9), date(2099, 12, 31)),
]
TEXTS = {
    "status": ["Ongoing", "Ongoing", "Terminated", "Completed", "ONGOING", None],
    "state": ["CA", "CA", "ca", "CA ", "", "Québec", None],
    "classification": [
        "Class I",
        "Class I",
        "Class II",
        "Class III",
        "Class I ",
        "",
        None,
    ],
    "recalling_firm": ["Big Firm"] * 4
    + ["big firm.", "Bög Farms", "😀 Co", "￿", "", None],
    "product_description": ['jam "12\\oz"\n\tjar\r', "tea \x00", "", "null", None],
    "reason_for_recall": [
        *(
            "Undeclared egg and LISTERIA",
            "Glass, then Salmonella",
            "heavy metals",
            "E.coli found",
        ),
        *(
            "rodent activity",
            "Rodent nests; 100% mold",
            "İ giardia",
            "does not\ndeclare",
            "",
            None,
        ),
    ],
}
DATES = (
    "recall_initiation_date",
    "report_date",
    "center_classification_date",
    "termination_date",
)
BATCH_KEYS = [
    make_batch_key("2024/12/31", "2024_full"),
    make_batch_key("2025/01/01", "0930"),
    make_batch_key("2025/08/15", "daily_20250801_20250814"),
    make_batch_key("2025/08/16", "daily_20250803_20250805"),
    make_batch_key("2026/02/30", "daily_20260230_20260301"),
    make_batch_key("2026/09/24", "2026_full"),
    make_batch_key("2026/09/24", "daily_20260910_20260923"),
    make_batch_key("2026/10/02", "daily_20261001_20260918"),
    make_batch_key("2026/10/03", "daily_20270101_20270105"),
    "archive/by hand.json",
    "other/2026/10/01/recalls_daily_20260926_20260927.json",
]
INVALID_BODIES = [
    *(
        "",
        " \n",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"results": []}]',
        "<html>Busy</html>",
        "{}",
    ),
    *(
        '{"results": null}',
        '{"results": "[]"}',
        '{"results": ""}',
        '{"results": {"a": 1}}',
    ),
    '{"results": [{"recall_number": "LOST"}, {"recall_',
    '{"results": [{"recall_number": "LOST"}]',
    '{"results": [{"recall_number": "LOST"}]} trailing',
    '{"results": [{"recall_number": "LOST"}]}]}',
    '{"results": [{"recall_number": "LOST"}]}\n{"results": []}',
    '{"results": [{"recall_number": "LOST"}]}, {"results": []}',
    "{'results': [{'recall_number': 'LOST'}]}",
    '{"results": [{"recall_number": "LOST"}]},{"seal": "forged"}]} junk',
    '{}], "frame": [{}, {"results": [{"recall_number": "LOST"}]}',
]
EDGE_CASE_BODIES = [
    '{"results": []}',
    '{"results": [{"recall_number": "B", "city": "x", "city": 1, "n": {"a": 1, "a": 2}}, 5]}',
    json.dumps(
        {"meta": '{"results": {"total": 1}}', "results": ['{"recall_number": "TEXT"}']}
    ),
    '{"meta": 5, "results": [5, null, "text", [1], {}, {"recall_number": 17, "state": true}]}',
    '{"meta": {"results": {"total": "3", "skip": 9}}, "results": [{"recall_number": "F-2"}]}',
    '{"results": [{"Recall_Number": "F-3", "x.y": {}}], "meta": {"results": {"total": 1.0}}}',
    json.dumps(
        {"results": [{"recall_number": "F-4", "lots": [{"a": [1]}], "kg": 1.5}]},
        indent=2,
    ),
]
EDGE_CASE_OBJECT_KEYS = [
    *(
        "bronze/food/_hidden.json",
        "bronze/food/.staging/a.json",
        "bronze/food/12:30.json",
    ),
    *(
        "bronze/food/a b/100%20+é.json",
        "bronze/food/x=1/[a]*.json",
        "bronze/food/recalls_.json",
    ),
    *("bronze/food/a:b/c.json", "bronze/food/a/b/c/d/e/f/recalls_2020_full.json"),
    *(
        "bronze/food/2026/10/08/recalls_daily_20260924_20261007.json",
        "bronze/food/x.json/y.json",
    ),
    *("bronze/food/recalls_2025_full.JSON", "bronze/food/recalls_2025_full.json.tmp"),
    *("bronze/food_trial/recalls_2025_full.json", "bronze/food/2026/10/01/_SUCCESS"),
]
# Batch keys that cannot be used as file paths without escaping.
INVALID_OBJECT_KEYS = [
    *("bronze/food//a.json", "bronze/food/x.json", "bronze/food/../../../up.json"),
    *(f"bronze/food/{'é' * 300}.json", "bronze/food/%escaped/61.json"),
]
NOON = datetime(2026, 10, 8, 12, tzinfo=timezone.utc)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables, guaranteeing only the unique ID and non-null constraints."""
    rng = random.Random(seed)
    return {
        "recall_feed": _generate_feed(rng),
        "bronze_records": _generate_bronze_records(rng),
        "bronze_objects": _generate_objects(rng),
        "silver_recalls": _generate_silver_recalls(rng),
        "fetch_runs": _generate_fetch_runs(rng),
        "fetch_pages": _pages(rng),
        "hazard_rules": _generate_rules(rng),
        "hazard_reviews": _generate_reviews(rng),
    }


def _random_date(rng: random.Random) -> date:
    recent = date(2026, 10, 8) - timedelta(rng.randrange(420))
    return rng.choice([rng.choice(BOUNDARY_DATES), recent])


def _random_record(rng: random.Random) -> dict:
    def random_date_string() -> str | None:
        is_invalid = rng.random() < 0.2
        return (
            rng.choice(BAD_DATES)
            if is_invalid
            else _random_date(rng).isoformat().replace("-", "")
        )

    return {
        "recall_number": rng.choice([rng.choice(KEYS), f"F-{rng.randrange(40)}"]),
        **{name: rng.choice(values) for name, values in TEXTS.items()},
        **{name: random_date_string() for name in DATES},
    }


def _generate_feed(rng: random.Random) -> list[dict]:
    ids = rng.sample(range(-50, 500), 297) + [-(2**62), 2**40, 2**62]
    rows = []
    for feed_id in ids:
        published_at = NOON - timedelta(
            rng.randrange(40), microseconds=rng.choice([-1, 0, 1])
        )
        skewed_date = {"report_date": "20260930"} if rng.random() < 0.2 else {}
        extra_fields = {
            "city": rng.choice(["", None, "Malmö"]),
            "code_info": "lot " * 500,
        }
        rows.append(
            {
                "feed_id": feed_id,
                "published_at": published_at,
                **_random_record(rng),
                **skewed_date,
                **extra_fields,
            }
        )
    return rows


def _generate_bronze_records(rng: random.Random) -> list[dict]:
    rows, latest_by_key = [], {}
    for batch_key in sorted(BATCH_KEYS):
        for pos in sorted(rng.sample(range(-5, 70), 30)) + [2**40]:
            record = _random_record(rng)
            if rng.random() < 0.6:
                record = latest_by_key.get(record["recall_number"], record)
            latest_by_key[record["recall_number"]] = record
            rows += [{"batch_key": batch_key, "pos": pos, **record}] * rng.choice(
                [1, 1, 1, 3]
            )
    return rng.sample(rows, len(rows))


def _generate_objects(rng: random.Random) -> list[dict]:
    keys = BATCH_KEYS + EDGE_CASE_OBJECT_KEYS + INVALID_OBJECT_KEYS
    bodies = {
        key: make_envelope(*(_random_record(rng) for _ in range(8))) for key in keys
    }
    for i, body in enumerate(INVALID_BODIES + EDGE_CASE_BODIES):
        bodies[
            make_batch_key(f"2026/10/05/{i:03d}", "2004_full" if i == 0 else "odd")
        ] = body
    return [
        {
            "object_key": key,
            "modified_at": NOON - timedelta(rng.randrange(9)),
            "body": body,
        }
        for key, body in bodies.items()
    ]


def _generate_silver_recalls(rng: random.Random) -> list[dict]:
    keys = ["", "N/A", "😀", "￿"] + [f"F-{number}" for number in range(20, 320)]
    return [
        {
            **_random_record(rng),
            "recall_number": key,
            **{
                name: None if rng.random() < 0.2 else _random_date(rng)
                for name in DATES
            },
        }
        for key in keys
    ]


def _generate_fetch_runs(rng: random.Random) -> list[dict]:
    arguments = [
        None,
        "",
        " ",
        "20260930",
        "02190412",
        "2026",
        "2003",
        "2027",
        "0000",
        "2026\n",
    ]
    return [
        {
            "run_id": run_id,
            "started_at": NOON + timedelta(minutes=rng.choice([-721, -720, 0, 0, 719])),
            "job": rng.choice(["daily", "daily", "backfill", "manual", "Daily"]),
            "argument": rng.choice(arguments),
            "bucket": rng.choice(
                ["main", "main", "main", "../a:b c*/é", "é" * 300, "", None]
            ),
        }
        for run_id in range(-2, 120)
    ]


def _pages(rng: random.Random) -> list[dict]:
    def random_meta() -> dict | None:
        total = rng.choice([None, 0, 0, 1, 2, 3, 4, 25_000, 25_001])
        full_meta = {
            "results": {"total": total},
            "last_updated": rng.choice(["2026-10-01", None]),
        }
        return rng.choice([full_meta] * 8 + [None, {"results": None}])

    def random_results() -> list | None:
        records = [
            _random_record(rng) if rng.random() < 0.9 else None
            for _ in range(rng.randrange(4))
        ]
        return records if rng.random() < 0.9 else None

    return [
        {
            "page_id": page_id,
            "run_id": rng.choice([7, rng.randrange(-2, 130), rng.randrange(-2, 130)]),
            "skip": rng.choice([0, 0, 0, 2, -1, 2**40, rng.randrange(2**20)]),
            "attempt": 1,
            "received_at": NOON + timedelta(microseconds=rng.randrange(10**9)),
            "http_status": rng.choice([200] * 6 + [404, 429, 503, None]),
            "meta": random_meta(),
            "results": random_results(),
        }
        for page_id in rng.sample(range(1_000), 450)
    ]


def _generate_rules(rng: random.Random) -> list[dict]:
    keywords = [
        "",
        " ",
        "E.coli",
        "100%",
        "_",
        "[",
        "rodent",
        "rodent activity",
        "İ",
        "'\\",
        "\n",
    ]
    return [
        {
            "rule_id": rule_id,
            "rule_set": rng.choice(["proposed", "proposed", "narrow", "Proposed"]),
            "priority": rng.randrange(3),
            "category": rng.choice(["pathogen", "other", "pests", ""]),
            "keyword": rng.choice(keywords),
        }
        for rule_id in range(30)
    ] + [
        {
            "rule_id": 30,
            "rule_set": "idle",
            "priority": 0,
            "category": "x",
            "keyword": "",
        }
    ]


def _generate_reviews(rng: random.Random) -> list[dict]:
    return [
        {
            "review_id": review_id,
            "reason_for_recall": rng.choice(TEXTS["reason_for_recall"]),
            "reviewed_label": rng.choice(["allergen", "pests", ""]),
        }
        for review_id in range(-10, 50)
    ]
