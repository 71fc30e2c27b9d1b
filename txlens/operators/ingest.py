"""Conversions between raw records, transfer messages and payment orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.functions.messages import message_json, name_based_uuid, parse_json_object
from txlens.functions.money import is_finite
from txlens.functions.times import format_iso, parse_iso
from txlens.model import MESSAGE_FIELDS, TRANSFER
from txlens.plans.lookup import lookup

# A message missing any of these fields is not a valid transfer.
REQUIRED_FIELDS = ("send_id", "receive_id", "amount")

# Reporting bank and channel set on published messages.
REPORTING_BANK = "bank_home"
CHANNEL = "mobile_app"


def _with_parsed_message(records: DataFrame) -> DataFrame:
    # The generator blocks predicate pushdown. With a plain projection, each filter would re-parse the JSON.
    return records.select(
        "*", F.explode(F.array(parse_json_object("value"))).alias("_message")
    )


_IS_VALID = " AND ".join(f"_message.{name} IS NOT NULL" for name in REQUIRED_FIELDS)


def decode_transfers(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse valid transfers from `value`, returning the `keep` columns, the ten message fields and `event_time`.

    A record is valid if it is a JSON object with a sender, a receiver and a numeric amount. Transfers with an
    unparseable date are kept with a null `event_time`. Supports streaming DataFrames.
    """
    valid_records = _with_parsed_message(records).filter(_IS_VALID)
    return valid_records.select(
        *keep, "_message.*", parse_iso("_message.date").alias("event_time")
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return exactly the records that `decode_transfers` drops, adding the first failed check as `reason`."""
    # Parse the fields as strings to distinguish a type mismatch from a missing field.
    string_fields = parse_json_object(
        "value", ", ".join(f"{name} string" for name in REQUIRED_FIELDS)
    )
    missing_field_cases = " ".join(
        f"WHEN _text.{name} IS NULL THEN 'no_{name}'" for name in REQUIRED_FIELDS
    )
    reason_expr = f"""CASE WHEN coalesce(length(value), 0) = 0 THEN 'empty'
                      WHEN _text IS NULL THEN 'not_object'
                      {missing_field_cases}
                      ELSE 'bad_amount' END AS reason"""
    rejected_records = _with_parsed_message(records).filter(f"NOT ({_IS_VALID})")
    return rejected_records.withColumn("_text", string_fields).selectExpr(
        *records.columns, reason_expr
    )


def encode_transfers(transfers: DataFrame) -> DataFrame:
    """Serialize the ten message fields into a JSON `value` column that `decode_transfers` can parse."""
    return transfers.withColumn("value", message_json())


def orders_to_messages(
    orders: DataFrame, accounts: DataFrame, reporting_bank: str = REPORTING_BANK
) -> DataFrame:
    """Return `order_id`, `value` and the ten message fields for each order with known parties and a finite amount.

    The `tx_id` is derived deterministically from the order, so republished orders can be deduplicated.
    """
    valid_orders = orders.filter(is_finite("amount"))
    for role in ("send", "receive"):
        party_accounts = accounts.selectExpr(
            f"account_no AS {role}_no",
            f"account_id AS {role}_id",
            f"bank AS {role}_entity",
        )
        valid_orders = lookup(valid_orders, party_accounts, [f"{role}_no"], "inner")
    idempotency_key = F.concat_ws(
        "/", F.lit(reporting_bank), "order_id", F.unix_micros("ordered_at")
    )
    messages = valid_orders.withColumns(
        {
            "msg_entity": F.lit(reporting_bank),
            "app_type": F.lit(CHANNEL),
            "amount": F.round("amount", 2),
            "date": format_iso("ordered_at"),
            "tx_type": F.coalesce("tx_type", F.lit(TRANSFER)),
            "tx_id": name_based_uuid(idempotency_key),
        }
    )
    return encode_transfers(messages).select("order_id", "value", *MESSAGE_FIELDS)
