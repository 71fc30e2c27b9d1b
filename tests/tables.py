"""Helpers for building small input tables. All parties, transfers and corrupt messages are synthetic test data."""

import json
import math
import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from txlens.model import (
    ACCOUNT_SCHEMA,
    HISTORY_SCHEMA,
    MESSAGE_FIELDS,
    ORDER_SCHEMA,
    RECORD_SCHEMA,
)

NAN, INF = math.nan, math.inf
# A Monday, six days before the DST transition in the test session's time zone.
START = datetime(2025, 3, 3, tzinfo=UTC)

_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(**offset)


def transfer(
    sender: str,
    receiver: str,
    amount: float = 1.0,
    time: datetime | None = START,
    **overrides: object,
) -> dict:
    """Build a transaction history row."""
    return {
        "send_id": sender,
        "receive_id": receiver,
        "amount": amount,
        "event_time": time,
        "date": time and time.isoformat(),
        "tx_type": "transfer",
        "batch_id": 0,
        **overrides,
    }


def message(row: dict) -> str:
    """Serialize a transaction history row as a JSON message."""
    fields = {name: row[name] for name in MESSAGE_FIELDS if name in row}
    return json.dumps(
        {**fields, "amount": row["amount"] if math.isfinite(row["amount"]) else "NaN"}
    )


def arrow_table(rows: Sequence[dict], schema: str) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with nulls."""
    fields = (field.split() for field in schema.split(", "))
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, _TYPES[data_type]) for name, data_type in fields])
    )


def frame(
    spark: SparkSession, rows: Sequence[dict], schema: str = HISTORY_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows with the given schema."""
    return spark.createDataFrame(arrow_table(rows, schema))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns, with timestamps in UTC."""
    table = df.select(*columns).orderBy(*columns).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def write_tables(
    data_dir: Path,
    history: Sequence[dict] = (),
    records: Sequence[dict] = (),
    accounts: Sequence[dict] = (),
    orders: Sequence[dict] = (),
) -> str:
    """Write each input table to `data_dir` as three Parquet part files."""
    for name, rows, schema in (
        ("tx_history", history, HISTORY_SCHEMA),
        ("feed_records", records, RECORD_SCHEMA),
        ("accounts", accounts, ACCOUNT_SCHEMA),
        ("payment_orders", orders, ORDER_SCHEMA),
    ):
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                arrow_table(rows[part::3], schema), table_dir / f"part-{part}.parquet"
            )
    return str(data_dir)


# The last two IDs sort in opposite orders in UTF-8 and UTF-16.
_USERS = [f"u{i:02d}" for i in range(40)] + [
    "hub",
    "",
    " u01",
    "U01",
    "café",
    "café",
    "ｕ",
    "𝓊",
]


def _make_edge_case_transfer(rng: random.Random, time: datetime) -> dict:
    sender = "hub" if rng.random() < 0.35 else rng.choice(_USERS)
    amount = rng.choice(
        [rng.randrange(1, 50_000) / 100] * 6 + [10.0, 0.0, -7.5, 0.125, 2.675, 1e9]
    )
    if sender in ("u02", "u03") and rng.random() < 0.1:
        amount = NAN
    return transfer(
        sender,
        rng.choice(_USERS),
        amount,
        None if rng.random() < 0.03 else time,
        tx_id=rng.choice([f"t{rng.randrange(6000)}"] * 20 + [None, ""]),
        tx_type=rng.choice(["transfer"] * 30 + ["fraud_alert", "FRAUD_ALERT", None]),
        send_entity=rng.choice(["bank_a", "bank_b", "Bank_a", None]),
        receive_entity=rng.choice(["bank_a", "bank_b", "", None]),
        batch_id=rng.choice([2, 3, 3, 3, 7, 8, 20]),
    )


def _make_edge_case_history(rng: random.Random) -> list[dict]:
    def sample_event_time() -> datetime:
        boundary = at(
            days=rng.choice([0, 0, 0, 1, 5, 6, 7, 21, 28, 90]),
            minutes=30 * rng.randrange(48),
        )
        return boundary + timedelta(
            microseconds=rng.choice(
                [0, 0, -1, 1, 300_000_000, rng.randrange(1_800_000_000)]
            )
        )

    rows = [_make_edge_case_transfer(rng, sample_event_time()) for _ in range(2400)]
    rows += [
        transfer("hub", "u05", 3.33, at(days=6, hours=5), tx_id="copied", batch_id=7)
    ] * 1200
    rows += [
        transfer("hub", "u06", amount, at(days=40, hours=hour))
        for hour, amount in enumerate([INF, -INF])
    ]
    rows += [
        transfer("hub", "u06", 4.0, at(days=40, hours=3)),
        transfer("only_nan", "u07", NAN),
    ]
    rows += [
        transfer("u08", "u09", 5.0, datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC))
    ]
    rows += [transfer("hermit", "hermit"), transfer("undated", "u10", time=None)]
    rows += [
        transfer("newcomer", "u11", 2.0, at(days=91, seconds=second), batch_id=20)
        for second in range(0, 30, 5)
    ]
    rows += [transfer("c0", "c1", 900.0, at(days=2), tx_type="fraud_alert")]
    rows += [
        transfer(f"c{hop}", f"c{hop + 1}", 800.0, at(days=2, hours=hop // 2))
        for hop in range(1, 6)
    ]
    rng.shuffle(rows)
    return rows


def _make_edge_case_records(rng: random.Random) -> list[dict]:
    valid = message(transfer("u01", "u02", 12.5))
    corrupt = [
        None,
        "",
        " ",
        "timeout",
        "12",
        "null",
        "{}",
        f"[{valid}]",
        valid[:-1],
        valid[:30],
        valid + valid,
    ]
    corrupt += [
        valid.replace("12.5", invalid_amount)
        for invalid_amount in ('"12.5"', "null", "true", '""', "[1]")
    ]
    corrupt += [valid.replace("send_id", "Send_ID"), valid.replace('"u02"', "null")]
    edge_cases = [
        valid.replace('"u01"', "7"),
        valid.replace("12.5", "12"),
        valid.replace(", ", ",\n"),
    ]
    edge_cases += [
        valid.replace("{", '{"fee": {"amount": 1, "send_id": "x"}, '),
        valid.replace("03-03", "02-30"),
    ]

    records = []
    offsets = [16_000, 0, 2**33]
    appended_at = START
    for i in range(2600):
        appended_at += timedelta(seconds=rng.choice([0, 0, 0.25, 10, 1800, 2100]))
        delay = timedelta(
            minutes=rng.choice([0] * 12 + [20, 21, 150, 800, 2880, 2881, 20_000, -45])
        )
        row = _make_edge_case_transfer(
            rng,
            (appended_at - delay).astimezone(
                timezone(timedelta(hours=rng.choice([0, 2])))
            ),
        )
        value = rng.choice(
            [message(row)] * 25 + [message(row).replace("+00:00", "")] * 3 + [valid]
        )
        if i % 20 == 0:
            value = (corrupt + edge_cases)[i // 20 % len(corrupt + edge_cases)]
        elif rng.random() < 0.1:
            value = rng.choice(records[-rng.choice([3, 2000]) :])["value"]
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 60 + [2, 40, 50_000])
        metadata = {
            "partition_id": partition,
            "record_offset": offsets[partition],
            "appended_at": appended_at,
        }
        records.append({**metadata, "value": value})
    return records


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write input tables covering edge cases that the schemas allow and that production feeds eventually contain."""
    rng = random.Random(seed)

    def sample_amount(scale: float) -> float | None:
        return rng.choice(
            [round(rng.uniform(0, scale), 2)] * 14 + [None, 0.0, -3.005, NAN, INF]
        )

    accounts = [
        {
            "account_id": user,
            "account_no": 100 + i,
            "bank": rng.choice(["bank_a", "bank_b", None]),
            "income": sample_amount(90_000),
            "spending": sample_amount(200),
            "opening_balance": 500.0 if user == "hub" else sample_amount(400),
        }
        for i, user in enumerate(
            ["hub", "idle", *(user for user in _USERS[2:] if user != "hub")]
        )
    ]
    account_numbers = (
        [account["account_no"] for account in accounts] + [100] * 20 + [None, 999]
    )
    orders = [
        {
            "order_id": order_id,
            "send_no": rng.choice(account_numbers),
            "receive_no": rng.choice(account_numbers),
            "amount": rng.choice(
                [rng.uniform(0, 120)] * 20
                + [None, NAN, INF, 0.004, 0.005, 2.675, -1.0, 1e300]
            ),
            "tx_type": rng.choice(["transfer", "fraud_alert", None]),
            "ordered_at": at(days=6, seconds=rng.randrange(100) * 300.5),
        }
        for order_id in range(300)
    ]
    return write_tables(
        data_dir,
        _make_edge_case_history(rng),
        _make_edge_case_records(rng),
        accounts,
        orders,
    )
