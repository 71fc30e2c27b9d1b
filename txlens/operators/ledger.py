"""Account balances in integer cents, limited to finite amounts and accounts with a finite opening balance.

A 64-bit overflow raises an error if it affects one of these accounts, since its balance would be incorrect.
Transfers between other parties never affect the balances.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txlens.functions.columns import window_by_keys
from txlens.functions.money import is_finite, to_cents, try_to_cents, to_decimal_cents
from txlens.functions.times import epoch_day_to_date, slot, utc_date
from txlens.model import DAY, PAIR_KEY
from txlens.operators.legs import explode_directions
from txlens.plans.lookup import salted_lookup
from txlens.plans.running import with_running_aggregates

_OVERFLOW_ERROR_EXPR = "raise_error('the transfers of ' || user_id || ' are too large to be counted in cents')"
_NET_FLOW_EXPR = f"CASE WHEN is_whole THEN in_cents - out_cents WHEN NOT is_whole THEN {_OVERFLOW_ERROR_EXPR} ELSE 0 END"


def get_opening_balances(accounts: DataFrame) -> DataFrame:
    """Return `user_id` and `opening_cents` for accounts with a finite opening balance."""
    return accounts.filter(is_finite("opening_balance")).select(
        F.col("account_id").alias("user_id"),
        to_cents("opening_balance").alias("opening_cents"),
    )


def to_postings(transfers: DataFrame, *extra_columns: str) -> DataFrame:
    """Split transfers with a finite amount into legs, with the amount in `cents` (null on overflow)."""
    amounts = transfers.filter(is_finite("amount")).select(
        *PAIR_KEY, try_to_cents("amount").alias("cents"), *extra_columns
    )
    return explode_directions(amounts).drop("counterparty_id")


def aggregate_money_flows(postings: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum `to_postings` rows into inflow (`in_cents`) and outflow (`out_cents`) by user and `extra_keys`.

    A sum is null on overflow. `is_whole` is false if either sum or any individual leg overflowed.
    """
    totals = postings.groupBy("user_id", *extra_keys).agg(
        F.expr(
            "try_sum(if(direction = 'received', coalesce(cents, 0), 0)) AS in_cents"
        ),
        F.expr("try_sum(if(direction = 'sent', coalesce(cents, 0), 0)) AS out_cents"),
        F.expr("every(cents IS NOT NULL) AS is_whole"),
    )
    return totals.withColumn(
        "is_whole",
        F.expr("is_whole AND in_cents IS NOT NULL AND out_cents IS NOT NULL"),
    )


def closing_balances(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each account's `closing_cents` after all transfers, including those without an event time."""
    return (
        get_opening_balances(accounts)
        .join(aggregate_money_flows(to_postings(transfers)), "user_id", "left")
        .selectExpr("user_id", f"opening_cents + {_NET_FLOW_EXPR} AS closing_cents")
    )


def running_balance(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's legs with a sequence number (`leg_no`), `change_cents` and the resulting `balance_cents`.

    Legs are ordered by event time and `tx_id` (nulls last), then debit before credit, then amount.
    """
    legs = salted_lookup(
        to_postings(transfers, "event_time", "tx_id"),
        get_opening_balances(accounts),
        ["user_id"],
        "inner",
    )
    legs = legs.withColumn("cents", F.expr(f"coalesce(cents, {_OVERFLOW_ERROR_EXPR})"))
    sort_keys = (
        "event_time IS NULL",
        "event_time",
        "tx_id IS NULL",
        "tx_id",
        "direction = 'received'",
        "cents",
    )
    change_expr = "if(direction = 'sent', -cents, cents)"
    ledger = with_running_aggregates(
        legs,
        ["user_id"],
        [*map(F.expr, sort_keys)],
        sums={"leg_no": F.lit(1), "moved": F.expr(change_expr)},
    )
    return ledger.selectExpr(
        "user_id",
        "leg_no",
        "event_time",
        "tx_id",
        "direction",
        f"{change_expr} AS change_cents",
        "opening_cents + moved AS balance_cents",
    )


def find_overdrafts(ledger: DataFrame) -> DataFrame:
    """Return debits in a `running_balance` ledger whose prior balance was non-positive or below the amount."""
    debits = ledger.filter("direction = 'sent'").selectExpr(
        "user_id",
        "leg_no",
        "event_time",
        "tx_id",
        "-change_cents AS amount_cents",
        "balance_cents - change_cents AS prior_cents",
    )
    return debits.filter("prior_cents <= 0 OR prior_cents < amount_cents")


def daily_balances(
    transfers: DataFrame, accounts: DataFrame, days: int = 90
) -> DataFrame:
    """Compute daily inflow, outflow and closing balance per account for the last `days` UTC days of the data."""
    dated_transfers = transfers.filter("event_time IS NOT NULL")
    last_day = F.lit(
        dated_transfers.agg(slot(F.max("event_time"), DAY)).first()[0]
    ).cast("bigint")
    # Roll all earlier transfers up into the day before the period. The opening balance sorts just before them.
    cutoff_day = last_day - days
    flows = aggregate_money_flows(
        to_postings(
            dated_transfers.withColumn(
                "day", F.greatest(slot("event_time", DAY), cutoff_day)
            ),
            "day",
        ),
        "day",
    )
    entries = flows.unionByName(
        get_opening_balances(accounts).withColumn("day", cutoff_day - 1),
        allowMissingColumns=True,
    )

    # Each user has at most `days` + 2 entries. Days without activity are forward-filled last, after the only sort.
    user_window = window_by_keys("user_id").orderBy("day")
    running_window = user_window.rowsBetween(Window.unboundedPreceding, 0)
    account_entries = entries.withColumn(
        "opened", F.sum("opening_cents").over(running_window)
    ).filter("opened IS NOT NULL")
    balance_intervals = account_entries.withColumns(
        {
            "closing_cents": F.col("opened")
            + F.sum(F.expr(_NET_FLOW_EXPR)).over(running_window),
            "first_day": F.greatest("day", cutoff_day + 1),
            "last_day": F.coalesce(F.lead("day").over(user_window) - 1, last_day),
        }
    )
    return (
        balance_intervals.filter("first_day <= last_day")
        .selectExpr("*", "explode(sequence(first_day, last_day)) AS shown_day")
        .select(
            "user_id",
            epoch_day_to_date("shown_day").alias("balance_date"),
            F.expr("if(shown_day = day, in_cents, 0) AS in_cents"),
            F.expr("if(shown_day = day, out_cents, 0) AS out_cents"),
            "closing_cents",
        )
    )


def compute_interbank_flows(transfers: DataFrame) -> DataFrame:
    """Compute daily gross and net flows per bank pair. 'forward' is from the bank whose name sorts first.

    Sums in cents are null on 64-bit overflow.
    """
    interbank_transfers = transfers.filter(is_finite("amount")).filter(
        "event_time IS NOT NULL AND send_entity != receive_entity"
    )
    flows = interbank_transfers.select(
        utc_date("event_time").alias("event_date"),
        F.least("send_entity", "receive_entity").alias("first_bank"),
        F.greatest("send_entity", "receive_entity").alias("second_bank"),
        F.expr("send_entity < receive_entity AS forward"),
        to_decimal_cents("amount").alias("cents"),
    )
    gross_flows = flows.groupBy("event_date", "first_bank", "second_bank").agg(
        F.expr("count_if(forward) AS forward_count"),
        F.expr("try_cast(sum(if(forward, cents, 0)) AS bigint) AS forward_cents"),
        F.expr("count_if(NOT forward) AS backward_count"),
        F.expr("try_cast(sum(if(forward, 0, cents)) AS bigint) AS backward_cents"),
    )
    return gross_flows.selectExpr(
        "*", "try_subtract(forward_cents, backward_cents) AS net_cents"
    )
