"""JSON parsing and serialization for transfer messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txlens.functions.columns import ColumnOrName, as_column
from txlens.model import FRAUD_ALERT, MESSAGE_FIELDS, MESSAGE_SCHEMA


def parse_json_object(value: ColumnOrName, schema: str = MESSAGE_SCHEMA) -> Column:
    """Parse a string or UTF-8 bytes into a struct, returning null unless the input is exactly one JSON object.

    `schema` must include `send_id`.
    """
    # `from_json` ignores anything after the first value, so wrap the input in an array and append a sentinel object.
    # The sentinel parses as the second element only if the input is exactly one complete value. It holds the input's
    # hash, which the input will not contain by accident.
    text = as_column(value).cast("string")
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"send_id":"'), sentinel, F.lit('"}]')
    )
    parsed = F.from_json(
        wrapped_json, f"array<struct<{schema}>>", {"allowSingleQuotes": "false"}
    )
    # Bind the array to a lambda variable so that it is parsed only once despite being referenced twice.
    return F.transform(
        F.array(parsed), lambda arr: F.when(F.get(arr, 1).send_id == sentinel, arr[0])
    )[0]


def message_json() -> Column:
    """Serialize the row's ten message fields as single-line JSON, including null fields."""
    return F.to_json(F.struct(*MESSAGE_FIELDS), {"ignoreNullFields": "false"})


def name_based_uuid(name: ColumnOrName) -> Column:
    """Return a deterministic version 3 UUID for `name`. Unlike a random UUID, it is stable across task retries."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def is_fraud() -> Column:
    """Return whether `tx_type` exactly matches the fraud label. The result is never null."""
    return F.col("tx_type").eqNullSafe(FRAUD_ALERT)
