"""Test message decoding, rejection, encoding and publishing."""

import json
import math
import uuid
from decimal import ROUND_HALF_UP, Context, Decimal

from tests.compare import assert_same_rows
from tests.tables import frame, collect_rows
from txlens.jobs.publish import publish_orders
from txlens.model import MESSAGE_FIELDS
from txlens.operators.ingest import decode_transfers, get_rejected_records
from txlens.operators.settlement import settle_orders
from txlens.sources import datasets
from txlens.sources.feed import FolderFeed, TopicFeed

# Synthetic corrupt and edge-case messages, mapped to the expected rejection reason (None if accepted).
EXPECTED_REJECT_REASONS = {
    '{"send_id": "a", "receive_id": "b", "amount": 1.5}': None,
    '{"send_id": 7, "receive_id": "", "amount": -3, "date": "soon"}': None,
    '{"fee": {"amount": "x"},\n"send_id": "a", "receive_id": "a", "amount": "NaN"}': None,
    None: "empty",
    "": "empty",
    " ": "not_object",
    "null": "not_object",
    "upstream timeout": "not_object",
    '[{"send_id": "a", "receive_id": "b", "amount": 1}]': "not_object",
    '{"send_id": "a", "receive_id": "b", "amount": 1': "not_object",
    '{"send_id": "a", "receive_id": "b", "amount": 1, "date": "20': "not_object",
    '{"send_id": "a", "receive_id": "b", "amount": 1, "tags": [1': "not_object",
    '{"send_id": "a", "receive_id": "b", "amount": 1} and more': "not_object",
    '{"send_id": "a", "receive_id": "b", "amount": 1}, {}': "not_object",
    '{"send_id": "a", "receive_id": "b", "amount": 1}]': "not_object",
    '{"send_id": "a", "receive_id": "b", "amount": 1},{"send_id": "a", "receive_id": "b", "amount": 1}]': "not_object",
    '{"send_id": "a", "receive_id": "b", "amount": 1},null]': "not_object",
    '{"send_id": "a", "receive_id": "b", "amount": 1},{}] junk': "not_object",
    '{"heartbeat": 1}': "no_send_id",
    '{"amount": "x", "send_id": "a", "Receive_ID": "b"}': "no_receive_id",
    '{"send_id": "a", "receive_id": "b", "amount": null}': "no_amount",
    '{"send_id": "a", "receive_id": "b", "fee": {"amount": 1}}': "no_amount",
    '{"amount": "12.5", "send_id": "a", "receive_id": "b"}': "bad_amount",
    '{"send_id": "a", "receive_id": "b", "amount": {"value": 1}}': "bad_amount",
}


def test_every_record_is_decoded_or_rejected_with_reason(spark):
    rows = [
        {"number": i, "value": value} for i, value in enumerate(EXPECTED_REJECT_REASONS)
    ]
    records_df = frame(spark, rows, "number bigint, value string")
    expected_reasons = list(enumerate(EXPECTED_REJECT_REASONS.values()))
    assert collect_rows(get_rejected_records(records_df), "number", "reason") == [
        row for row in expected_reasons if row[1]
    ]
    decoded_df = decode_transfers(records_df, keep=["number"])
    assert collect_rows(decoded_df, "number", "send_id", "event_time") == [
        (0, "a", None),
        (1, "7", None),
        (2, "a", None),
    ]


def test_published_messages_decode_to_source_orders(spark, awkward_dir, tmp_path):
    orders_df = datasets.orders(spark, awkward_dir)
    accounts_df = datasets.accounts(spark, awkward_dir)
    target = FolderFeed(str(tmp_path / "feed"), "text")
    published_df = publish_orders(
        orders_df, accounts_df, target, reporting_bank="bank_z"
    )
    assert_same_rows(
        decode_transfers(target.read(spark)).select(*MESSAGE_FIELDS),
        published_df.select(*MESSAGE_FIELDS),
    )

    accounts_by_no = {
        row["account_no"]: row for row in accounts_df.toArrow().to_pylist()
    }
    messages = {
        row["order_id"]: json.loads(row["value"]) for row in published_df.collect()
    }
    assert len(
        {uuid.UUID(message.pop("tx_id")) for message in messages.values()}
    ) == len(messages)
    decimal_context = Context(prec=400, rounding=ROUND_HALF_UP)
    assert messages == {
        order["order_id"]: {
            "msg_entity": "bank_z",
            "app_type": "mobile_app",
            "send_entity": accounts_by_no[order["send_no"]]["bank"],
            "receive_entity": accounts_by_no[order["receive_no"]]["bank"],
            "send_id": accounts_by_no[order["send_no"]]["account_id"],
            "receive_id": accounts_by_no[order["receive_no"]]["account_id"],
            "amount": float(
                decimal_context.quantize(Decimal(str(order["amount"])), Decimal("0.01"))
            ),
            "date": order["ordered_at"].strftime("%Y-%m-%dT%H:%M:%SZ"),
            "tx_type": order["tx_type"] or "transfer",
        }
        for order in orders_df.toArrow().to_pylist()
        if {order["send_no"], order["receive_no"]} <= set(accounts_by_no)
        and order["amount"] is not None
        and math.isfinite(order["amount"])
    }


def test_check_funds_publishes_only_accepted_orders(spark, sample_dir, tmp_path):
    orders_df = datasets.orders(spark, sample_dir)
    accounts_df = datasets.accounts(spark, sample_dir)
    published_df = publish_orders(
        orders_df, accounts_df, FolderFeed(str(tmp_path), "text"), check_funds=True
    )
    accepted_df = settle_orders(orders_df, accounts_df).filter("status = 'accepted'")
    assert collect_rows(published_df, "order_id") == collect_rows(
        accepted_df, "order_id"
    )


def test_kafka_source_tolerates_data_loss_and_returns_feed_records(spark):
    source = TopicFeed("broker.invalid:9092", "transfers", max_records_per_batch=500)
    assert source.read_options("latest") == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "transfers",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }
    kafka_df = spark.sql(
        """SELECT 2 AS partition, 9L AS offset, timestamp_seconds(0) AS timestamp,
                  encode('{"send_id": "é", "receive_id": "b", "amount": 1}', 'UTF-8') AS value"""
    )
    decoded_df = decode_transfers(
        source.as_records(kafka_df), keep=["partition_id", "record_offset"]
    )
    assert collect_rows(decoded_df, "partition_id", "record_offset", "send_id") == [
        (2, 9, "é")
    ]
