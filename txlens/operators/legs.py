"""Split each transfer into two legs: 'sent' for the sender and 'received' for the receiver."""

from pyspark.sql import DataFrame


def explode_directions(df: DataFrame) -> DataFrame:
    """Explode each row into two, replacing `send_id` and `receive_id` with `user_id`, `counterparty_id` and `direction`.

    Unlike a union of two projections, this scans the input once. Supports streaming DataFrames.
    """
    return df.selectExpr(
        "*", "explode(array('sent', 'received')) AS direction"
    ).selectExpr(
        "if(direction = 'sent', send_id, receive_id) AS user_id",
        "if(direction = 'sent', receive_id, send_id) AS counterparty_id",
        "* EXCEPT (send_id, receive_id)",
    )


def to_legs(transfers: DataFrame) -> DataFrame:
    """Return both legs of every transfer as per-user statement rows, with the amount unchanged."""
    return explode_directions(transfers).select(
        "user_id",
        "event_time",
        "amount",
        "counterparty_id",
        "direction",
        "tx_type",
        "tx_id",
    )
