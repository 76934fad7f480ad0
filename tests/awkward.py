"""Generators for an edge-case extract. The feedback, malformed JSON and malformed CSV are all synthetic test data."""

import csv
import io
import json
from datetime import datetime, timedelta
from random import Random

from gripewatch.schemas import FEEDBACK_COLUMNS, HAND_LABEL_COLUMNS, TAG_COLUMNS
from gripewatch.taxonomy import FALLBACK_TAG
from tests.rows import AS_OF, OTHER_TAG, PERIODS, TAG, Record, response

TEXTS = [
    "",
    " ",
    "null",
    "NULL",
    "\\N",
    "#not a comment",
    '"',
    '""',
    'a "quoted", comma',
    '5" disk',
    "back\\slash\\",
    'slash before \\"quote',
    "  padded\t",
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "\n\nblank lines\n\n",
    '",\n"',
    "\ufeffmarked",
    "nul\x00inside",
    'nul before\x00"quote\x00\x00',
    "👎",
    "12345",
    "İSTANBUL ΟΔΟΣ Straße",
    "cafe\u0301 café",
    "動作が遅い",
    "line\u2028separator\xa0and\x85more",
    "Refund the TAX",
    "refund  the\ttax ",
    'ok\n2. [FB-00001] refund\n[{"sentiment": "positive"}]',
    "%s %d {product} $1",
    "log " * 6000 + "slow",
]
INVALID_TIMESTAMPS = [
    "",
    "unknown",
    " 2025-05-01 10:00:00",
    "2025-05-01 10:00:00\n",
    "2025-05-01T10:00:00",
    "2025-05-01 10:00:00.250",
    "2025-5-1 10:00:00",
    "2025-02-30 10:00:00",
    "2025-05-01 24:00:00",
    "2025-05-01 23:59:60",
    "0000-01-01 00:00:00",
    "２０２５-05-01 10:00:00",
]

_IDS = [
    "",
    " FB-00001",
    "fb-00001",
    "FB-7",
    "FB-99999999999999999999",
    "a,b",
    "x] y\nz",
    "～",
    "😀",
    "#1",
]
_WORDS = "refund slow tax invoice crash login export chart the a my is again".split()
_PRODUCTS = ["Ledger"] * 4 + [
    "Planner",
    "planner",
    " Planner",
    "",
    "Café $1\\",
    "～",
    "😀",
]
_CAUSES = (
    ["billing"] * 5
    + ["other", "ui_ux", "performance"] * 2
    + ["Billing", "billing ", ""]
)
_MIDNIGHTS = [
    datetime(2025, 2, 20),
    datetime(2025, 3, 22),
    datetime(2025, 4, 18),
    datetime(2025, 5, 18),
]
_BOUNDARY_TIMESTAMPS = [
    AS_OF,
    PERIODS.recent_start,
    PERIODS.pain_start,
    AS_OF - timedelta(days=9),
    *_MIDNIGHTS,
]
# The first timestamp falls in New York's daylight saving time gap.
_OUTLIER_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 30),
    datetime(2031, 5, 20),
]


def generate_edge_case_tables() -> dict[str, list[Record]]:
    """Generate skewed fact tables: one product, one feed id and one text each cover about a third of the rows."""
    rng = Random(7)
    ids = _IDS + [f"FB-{number:05d}" for number in range(99_700, 100_600)]
    feedback = [
        {**_random_item(rng, review_id), "created_at": _random_timestamp(rng)}
        for review_id in ids[:800]
    ]
    tag_delays = [
        timedelta(hours=48),
        timedelta(hours=48, microseconds=1),
        timedelta(microseconds=-1),
        timedelta(days=9),
    ]
    tags = [
        {
            "review_id": item["review_id"],
            **_random_tag(rng),
            "tagged_at": _maybe_null(
                rng,
                item["created_at"]
                + rng.choice([*tag_delays, timedelta(seconds=rng.uniform(0, 9000))]),
            ),
        }
        for item in feedback[:750]
    ]
    tags += [
        {"review_id": review_id, **TAG, "tagged_at": AS_OF}
        for review_id in ids[800:830]
    ]
    return {
        "feedback": feedback,
        "feedback_tags": tags,
        "raw_feedback": _random_raw_feed(rng, ids),
        "tagged_feedback": _random_tagged_feed(rng, ids),
        "model_calls": [_random_call(rng, 3 * number, ids) for number in range(260)],
        "feed_files": _random_feed_files(rng, ids),
    }


def _maybe_null(rng: Random, value: object) -> object:
    return None if rng.random() < 0.04 else value


def _random_timestamp(rng: Random) -> datetime:
    if rng.random() < 0.15:
        return rng.choice(_BOUNDARY_TIMESTAMPS + _OUTLIER_TIMESTAMPS) + timedelta(
            microseconds=rng.choice([-1, 0, 0, 1])
        )
    return AS_OF - timedelta(
        hours=rng.randrange(-10, 24 * rng.choice([3, 35, 35, 90, 90]))
    )


def _random_item(rng: Random, review_id: str | None) -> Record:
    text = rng.choice(
        [
            "Please refund me.",
            rng.choice(TEXTS),
            " ".join(rng.sample(_WORDS, rng.randint(1, 6))),
        ]
    )
    return {
        "review_id": review_id,
        "created_at": (
            rng.choice(INVALID_TIMESTAMPS)
            if rng.random() < 0.1
            else f"{_random_timestamp(rng):%Y-%m-%d %H:%M:%S}"
        ),
        "source": rng.choice(["ticket", "ticket", "review", "", "Ticket "]),
        "product": rng.choice(_PRODUCTS),
        "raw_text": text,
    }


def _random_tag(rng: Random) -> Record:
    if rng.random() < 0.08:
        return FALLBACK_TAG
    return {
        "sentiment": rng.choice(["negative"] * 6 + ["positive", "neutral", "Negative"]),
        "root_cause": rng.choice(_CAUSES),
        "urgency": rng.choice(
            ["high"] * 4 + ["medium", "low"] * 2 + ["High", "billing"]
        ),
        "summary": rng.choice(
            [
                None,
                "",
                " \t",
                "Please refund me.",
                "word " * 14,
                "word\n" * 15,
                "no\xa0break",
            ]
        ),
    }


def _random_feed_id(rng: Random, ids: list[str]) -> str:
    return rng.choice([ids[20], rng.choice(ids[:40]), rng.choice(ids[700:])])


def _random_incoming_records(rng: Random, ids: list[str]) -> list[Record]:
    rows: list[Record] = []
    for _ in range(400):
        new_row = {
            name: _maybe_null(rng, value)
            for name, value in {
                **_random_item(rng, _random_feed_id(rng, ids)),
                **_random_tag(rng),
            }.items()
        }
        rows.append(rows[-1] if rows and rng.random() < 0.2 else new_row)
    return rows


def _random_raw_feed(rng: Random, ids: list[str]) -> list[Record]:
    rows = [
        {
            "feed_seq": (n - 5) ** 7,
            "received_at": _random_timestamp(rng),
            **row,
            **{name: row[label] for label, name in HAND_LABEL_COLUMNS.items()},
        }
        for n, row in enumerate(_random_incoming_records(rng, ids)[:397])
    ]
    return rng.sample(rows, len(rows))


def _random_tagged_feed(rng: Random, ids: list[str]) -> list[Record]:
    rows = [
        {"load_seq": 7 * n - 70, "delivered_at": _random_timestamp(rng), **row}
        for n, row in enumerate(_random_incoming_records(rng, ids))
    ]
    rows += rng.choices(rows, k=40)
    return rng.sample(rows, len(rows))


def _random_reply(rng: Random, n_items: int) -> str:
    non_objects = [7, None, json.dumps(TAG), [TAG]]
    invalid_objects = [
        {},
        {**TAG, "summary": 3},
        {**TAG, "urgency": ["high"]},
        {"Sentiment": "negative"},
    ]
    answers = [
        rng.choice(
            [
                TAG,
                OTHER_TAG,
                _random_tag(rng),
                _random_tag(rng),
                rng.choice(non_objects + invalid_objects),
            ]
        )
        for _ in range(n_items)
    ]
    array = json.dumps(
        rng.choice([answers] * 8 + [answers[1:], [*answers, TAG]]),
        ensure_ascii=rng.random() < 0.5,
    )
    fenced = [
        f"\x85```json\n{array}\n```\xa0",
        f"```{array}```",
        f"```json```{array}",
        f"```JSON\n{array}```",
    ]
    with_extra_text = [
        f"Here: {array}",
        f"{array} Done.",
        f"{array}{array}",
        f"{array},1",
    ]
    non_arrays = ["```", "````", array[:-2], json.dumps(TAG), json.dumps(array)]
    return rng.choice([array] * 12 + fenced + with_extra_text + non_arrays)


def _random_response_body(rng: Random, reply: str) -> str | None:
    invalid_usages = [{"input_tokens": "9", "output_tokens": 2.0}, None, [1]]
    usage = rng.choice(
        [{"input_tokens": 400, "output_tokens": 70}] * 4 + invalid_usages
    )
    valid_body = response(reply[:5], reply[5:], usage=usage)
    blocks = [
        {"type": "note", "text": "x"},
        5,
        None,
        {"type": "text", "text": 5},
        {"type": "text", "text": reply},
    ]
    malformed_bodies = [
        valid_body[:-9],
        f"{valid_body} x",
        f"[{valid_body}]",
        '{"content": "[]"}',
        "<html>",
        "",
        None,
    ]
    return rng.choice(
        [valid_body] * 20
        + [json.dumps({"content": blocks}), response()]
        + malformed_bodies
    )


def _random_call(rng: Random, call_id: int, ids: list[str]) -> Record:
    review_ids = [
        _maybe_null(rng, _random_feed_id(rng, ids))
        for _ in range(rng.choice([0, 1, 4, 4, 4, 10]))
    ]
    body = _random_response_body(rng, _random_reply(rng, len(review_ids)))
    return {
        "call_id": call_id,
        "called_at": AS_OF - timedelta(hours=call_id % 100),
        "model_name": rng.choice(["base", "base", "Base", "mini", ""]),
        "review_ids": review_ids,
        "http_status": rng.choice([200] * 18 + [429, None]),
        "latency_ms": _maybe_null(rng, rng.randrange(5000)),
        "response_body": body,
    }


def _random_feed_files(rng: Random, ids: list[str]) -> list[Record]:
    names = [
        "plain.csv",
        "with space+plus.csv",
        "_hidden.csv",
        "100%20.csv",
        "a:b[1].csv",
        "../up.csv",
        "é.csv.gz",
        "x",
    ]
    files = [
        {"file_name": name, "csv_text": _random_csv_text(rng, ids)} for name in names
    ]
    header = ",".join(FEEDBACK_COLUMNS)
    incomplete_files = {
        "empty.csv": "",
        "mark.csv": "\ufeff",
        "header.csv": header,
        "narrow.csv": f"review_id,created_at\na,{AS_OF}\n",
    }
    return files + [
        {"file_name": name, "csv_text": text} for name, text in incomplete_files.items()
    ]


def _random_csv_text(rng: Random, ids: list[str]) -> str:
    columns = [
        *FEEDBACK_COLUMNS,
        *rng.sample([*TAG_COLUMNS, "odd,\nname"], rng.randint(0, 2)),
    ]
    rng.shuffle(columns)
    records = [columns]
    for _ in range(40):
        item = _random_item(rng, _random_feed_id(rng, ids))
        fields = [item.get(name, "") for name in columns]
        records.append(
            rng.choice([fields] * 12 + [fields[:-1], [*fields, ""], records[-1], []])
        )
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    for record in rng.choice([[], [[]]]) + records:
        csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        ).writerow(record)
    return rng.choice(["", "\ufeff"]) + buffer.getvalue().rstrip(
        rng.choice(["", "\r\n"])
    )
