"""Generate a small edge-case dataset. All data, including the corrupted text, is synthetic.

The data is skewed: a third of the requests come from one address in a single burst, and a third of
the feed shares one key. Timestamps straddle the Unix epoch and include fractional seconds, and keys
include the minimum and maximum 64-bit values.
"""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardbook import schemas

START = datetime(1969, 11, 20, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")

TYPES = (
    ["Noise"] * 6
    + ["Heat"] * 3
    + ["Rats"] * 3
    + ["noise", " Noise\u00a0", "Nois", "Noisé", ""]
)
EDGE_CASE_TYPES = [
    "\u3000",
    "Heat  Loss",
    "heat\tloss",
    "\U0001f600",
    "\uff5e",
    "Hat",
    "Beat",
]
TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "Loud party; again",
    'said "never", twice',
    '"',
    '""',
    "one\ntwo",
    "\n\n1,2,3\n",
    "one\r\ntwo\r",
    "back\\slash\\",
    '\\"',
    "#remark",
    'a\x00"b',
    "楼下 \U0001f620",
    "long " * 7000,
]
TIMES = [
    "0001-01-01 0:0:0",
    "1582-10-10 01:02:03",
    "1970-3-8T2:30:00",
    "1970-02-30 01:00:00",
    "1970-01-05 24:00:00",
    "1970-01-05 10:00:60",
    "0000-01-05",
    "1970-01-05",
    "1/5/1970 12:00:01 am",
    "1/5/1970 0:00:01 PM",
    "1/5/1970 13:00:01 PM",
    "12/31/1969 11:59:59 pM",
    "\t1970-01-05 10:00:00\u2003",
    "  ",
    "",
    None,
]
KEYS = [
    "+7",
    "007",
    " 7",
    "0",
    "-3",
    "1.0",
    "1e3",
    "\uff19",
    "",
    None,
    str(2**63),
    str(2**63 - 1),
]
COORDINATES = [
    "NaN",
    "-nan",
    "-inf",
    "1e999",
    "4.07e1",
    "40.",
    "40.7d",
    "0",
    "",
    " ",
    None,
]
BOROUGHS = ["BRONX", "QUEENS", "STATEN ISLAND", None]


def write_tables(output_dir: Path, with_rows: bool = True) -> str:
    """Write the six tables as Parquet and return the output directory."""
    rng = random.Random(11)
    requests = _make_requests(rng)
    tables = {
        "service_requests": (schemas.STORED_REQUESTS_SCHEMA, requests),
        "raw_requests": (schemas.FEED_SCHEMA, _make_feed(rng, requests)),
        "export_records": (schemas.EXPORT_RECORDS_SCHEMA, _make_exports(rng)),
        "bad_rows": (schemas.BAD_ROWS_SCHEMA, _make_bad_rows(rng)),
        "etl_watermarks": (schemas.LEDGER_SCHEMA, _make_ledger()),
        "run_reports": (schemas.REPORT_FILES_SCHEMA, _make_reports()),
    }
    for name, (schema, rows) in tables.items():
        records = [dict(zip(schema.names, row)) for row in rows if with_rows]
        rng.shuffle(records)
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_requests(rng: random.Random) -> list[tuple]:
    burst_start = datetime(1969, 12, 31, 22, tzinfo=UTC)
    addresses = [
        (40.7 + rng.random() / 30, -73.9 + rng.random() / 30) for _ in range(25)
    ]
    addresses += [(40.4, -74.3), (41.2, -73.4)]
    addresses += [(None, None), (99.0, None), (NAN, -73.9), (0.0, INF)]
    complaints = []
    for _ in range(300):
        created_at = burst_start + timedelta(minutes=10 * rng.randrange(24))
        complaints.append((created_at, "Noise", 40.71, -73.91))
    for _ in range(150):
        created_at = burst_start + timedelta(seconds=rng.uniform(0, 20_000))
        complaints.append(
            (created_at, "Noise", rng.gauss(40.71, 0.001), rng.gauss(-73.91, 0.001))
        )
    for step in range(40):
        created_at = burst_start + timedelta(hours=step, microseconds=step // 30)
        # Space points unevenly: ties between zone centroids would depend on summation order.
        latitude = 40.8 + step * 0.0008 + step**2 * 1e-6
        complaints += [
            (created_at, "Heat", latitude, -73.8),
            (created_at, "Rats", 40.9, -73.8),
        ]
    for _ in range(370):
        created_at = START + timedelta(seconds=rng.randrange(450 * 86400))
        complaint_type = rng.choice(TYPES if rng.random() < 0.9 else EDGE_CASE_TYPES)
        complaints.append((created_at, complaint_type, *rng.choice(addresses)))

    keys = rng.sample(range(1, 2000), len(complaints) - 4) + [
        0,
        -5,
        -(2**63),
        2**63 - 1,
    ]
    rng.shuffle(keys)
    ingestion_times = [START + timedelta(days=days) for days in (-9, 0, 1, 1.5, 3, 700)]
    rows = []
    for key, (created_at, complaint_type, latitude, longitude) in zip(keys, complaints):
        resolution_hours = rng.choice(
            [None, 0, -2, 1 / 6, rng.expovariate(0.01), rng.randrange(100)]
        )
        closed_at = (
            None
            if resolution_hours is None
            else created_at + timedelta(hours=resolution_hours)
        )
        ingested_at = rng.choice([None, *ingestion_times])
        borough = rng.choice(BOROUGHS + ["BRONX", "BRONX", "queens"])
        rows.append(
            (
                key,
                created_at,
                closed_at,
                complaint_type,
                _random_text(rng),
                borough,
                latitude,
                longitude,
                ingested_at,
            )
        )
    return rows


def _random_text(rng: random.Random) -> str | None:
    return rng.choice(TEXTS if rng.random() < 0.2 else TEXTS[:-1])


def _make_raw_row(rng: random.Random, key: object) -> list:
    def maybe_replace(value, edge_cases):
        return value if rng.random() < 0.85 else rng.choice(edge_cases)

    created_at = START + timedelta(days=rng.randrange(120))
    closed_date = rng.choice(
        [None, f"{created_at + timedelta(hours=5):%m/%d/%Y %I:%M:%S %p}"]
    )
    return [
        maybe_replace(str(key), KEYS),
        maybe_replace(f"{created_at:%Y-%m-%d %H:%M:%S}", TIMES),
        maybe_replace(closed_date, TIMES),
        maybe_replace("Noise", [*TYPES, *EDGE_CASE_TYPES, "Brand new", None]),
        _random_text(rng),
        maybe_replace(rng.choice(BOROUGHS), [" queens\t", "STATEN  ISLAND", " ", ""]),
        maybe_replace("40.71", COORDINATES),
        maybe_replace("-73.91", COORDINATES),
    ]


def _make_feed(rng: random.Random, requests: list[tuple]) -> list[tuple]:
    rows = [_make_raw_row(rng, 2222) for _ in range(300)]
    rows += [_make_raw_row(rng, rng.randrange(1900, 2200)) for _ in range(500)]
    for key, created_at, closed_at, *other_fields, _ in requests[-100:]:
        timestamps = [
            ts and f"{ts:%Y-%m-%dT%H:%M:%S}" for ts in (created_at, closed_at)
        ]
        rows.append(
            [
                None if value is None else str(value)
                for value in (key, *timestamps, *other_fields)
            ]
        )
    positions = rng.sample(range(-(2**61), 2**61), len(rows))
    delivery_dates = [
        date(1970, 1, 25) + timedelta(days=d) for d in (0, 1, 2, 7, 8, 9, 15, 16, 23)
    ]
    feed = [
        (position, rng.choice(delivery_dates), *row)
        for position, row in zip(positions, rows)
    ]
    return [
        *feed,
        (
            2**62,
            delivery_dates[-2],
            "5000",
            "9999-12-31 23:59:59",
            None,
            "Heat",
            *[None] * 4,
        ),
    ]


def _make_bad_rows(rng: random.Random) -> list[tuple]:
    dates = [date(1970, 1, 1), date(1970, 1, 2)]
    rows = [
        (rng.choice(dates), *_make_raw_row(rng, rng.randrange(1980, 2020)))
        for _ in range(200)
    ]
    return rows + rows[:20]


def _make_exports(rng: random.Random) -> list[tuple]:
    def to_csv_record(values: list) -> str:
        texts = [value or "" for value in values]
        unquoted_mask = [
            rng.random() < 0.8 and not set(text) & set(',"\r\n') for text in texts
        ]
        quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
        return ",".join(
            t if is_unquoted else q
            for t, q, is_unquoted in zip(texts, quoted, unquoted_mask)
        )

    fields = list(schemas.RAW_FIELDS)
    headers = {
        "plain.csv": fields,
        "_reversed 100%+é.csv": fields[::-1],
        "sub/extra=1.csv": ["two\nlines", *fields, "note", "note", ""],
        "B.csv": ["complaint_type", "unique_key", "created_date"],
        "twice.csv": [*fields, "borough"],
        "miscased.csv": ["Unique_Key", *fields[1:]],
    }
    records = [("only blank.csv", ""), ("only header.csv", to_csv_record(fields))]
    for file_name, header in headers.items():
        records += [(file_name, ""), (file_name, to_csv_record(header))]
        for _ in range(60):
            row = dict(zip(fields, _make_raw_row(rng, rng.randrange(1900, 2100))))
            text = to_csv_record([row.get(column, "x") for column in header])
            records.append(
                (
                    file_name,
                    rng.choice(
                        [text] * 15 + [text + ",", "", " ", to_csv_record(header)]
                    ),
                )
            )
    return [(3 * index - 50, *record) for index, record in enumerate(records)]


def _make_ledger() -> list[tuple]:
    def make_run(run_number, start_day, status, watermark_day, key):
        watermark = watermark_day and START + timedelta(days=watermark_day)
        started_at = START + timedelta(days=start_day)
        return (
            run_number,
            f"run-{run_number}",
            watermark,
            key,
            "full",
            9,
            5,
            4,
            started_at,
            None,
            status,
        )

    return [
        make_run(9, 0, "completed", 100, 1),
        make_run(2, 1, "completed", 90, 1),
        make_run(3, 1, "completed", 60, 2050),
        make_run(4, 1.25, "completed", None, 7),
        make_run(5, 5, "failed", 110, 1),
        make_run(6, 5, "running", None, None),
    ]


def _make_reports() -> list[tuple]:
    valid_json = '{"run_id": "a", "mode": "full", "rows": {"in": 10}, "durations_ms": {"load": 4}}'
    texts = [
        valid_json,
        f"\n {valid_json}\t",
        valid_json[:-1],
        valid_json + valid_json,
        valid_json + "]",
        valid_json + ', "x"',
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
        "",
        "null",
        "{}",
        '{"run_id": 5, "Status": "x", "rows": {"in": 1.0}, "durations_ms": {"load": "4"}}',
        '{"rows": [1], "durations_ms": {"extract": 1e2, "transform": {}, "load": 2}, "status": ""}',
        '{"rows": {"in": 99999999999999999999}, "durations_ms": null}',
        '{"rows": {"in": 3}, "durations_ms": {"load": 5, "refresh_mv": -5}}',
    ]
    return [(f"{index}.json", text) for index, text in enumerate(texts)]
