"""Publish payment orders to the feed."""

from pyspark.sql import DataFrame

from txlens.operators.ingest import REPORTING_BANK, orders_to_messages
from txlens.operators.settlement import settle_orders
from txlens.sources.feed import StreamSource


def publish_orders(
    orders: DataFrame,
    accounts: DataFrame,
    target: StreamSource,
    reporting_bank: str = REPORTING_BANK,
    check_funds: bool = False,
) -> DataFrame:
    """Publish the orders as transfer messages and return those messages.

    If `check_funds` is true, publish only the orders accepted by settlement.
    """
    if check_funds:
        orders = orders.join(
            settle_orders(orders, accounts).filter("status = 'accepted'"),
            "order_id",
            "left_semi",
        )
    messages = orders_to_messages(orders, accounts, reporting_bank)
    target.publish(messages)
    return messages
