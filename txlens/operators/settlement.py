"""Check a backlog of payment orders for sufficient funds.

Settlement is sequential: a declined order leaves the payee with less money, so their orders may be declined too.
Declines do not cascade through an account whose opening balance covers all its orders. The remaining accounts
are grouped into connected components (the `circle` column) by the orders between them. Each component is replayed
as a unit, which resolves any cascade of declines in a single pass. Every other account is its own component.

A large component or hot account is split into time chunks that are replayed in parallel, each assuming the
current decisions for earlier chunks. Components with a changed decision are replayed until convergence. Each
pass finalizes at least one more chunk, so the result exactly matches sequential processing, and the number of
passes is bounded by the number of chunks rather than orders.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txlens.functions.money import is_positive, to_cents
from txlens.network.components import assign_component_ids
from txlens.plans.lookup import lookup
from txlens.plans.running import CHUNK_COLUMN, IS_SPLIT_COLUMN, assign_balanced_chunks
from txlens.plans.scratch import stage

_ORDER = ("ordered_at", "order_id")

# Cap amounts to avoid overflow when converting to cents. The cap exceeds any balance, so they are still declined.
_BEYOND_ANY_BALANCE = 9e16


def settle_orders(
    orders: DataFrame, accounts: DataFrame, chunk_rows: int = 50_000
) -> DataFrame:
    """Return each order's `status` ('accepted', 'no_funds' or 'invalid') and the payer's `prior_cents`.

    Time chunks average at least `chunk_rows` entries. Larger chunks need fewer passes when accounts in a large
    component repeatedly run out of funds.
    """
    valid_orders = stage(_get_valid_orders(orders, accounts))
    entries = valid_orders.succeeded_by(
        assign_balanced_chunks(
            _to_ledger_entries(valid_orders.frame), ["circle"], _ORDER, chunk_rows
        )
    ).frame
    decisions = _replay(entries, _find_declined_orders(entries)).select(
        "order_id", "refused", "prior_cents"
    )
    return orders.join(decisions, "order_id", "left").selectExpr(
        "order_id",
        "CASE WHEN refused IS NULL THEN 'invalid' WHEN refused THEN 'no_funds' ELSE 'accepted' END AS status",
        "prior_cents",
    )


def _get_valid_orders(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return valid orders with the amount in `cents` and both parties' opening balances."""
    cents = F.when(
        is_positive("amount"), to_cents(F.least("amount", F.lit(_BEYOND_ANY_BALANCE)))
    )
    valid_orders = orders.withColumn("cents", cents).filter(
        "cents > 0 AND send_no != receive_no"
    )
    opening_cents = F.coalesce(to_cents("opening_balance"), F.lit(0))
    for role in ("send", "receive"):
        party_accounts = accounts.select(
            F.col("account_no").alias(f"{role}_no"),
            opening_cents.alias(f"{role}_opening"),
        )
        valid_orders = lookup(valid_orders, party_accounts, [f"{role}_no"], "inner")
    return valid_orders.drop("amount", "tx_type")


def _to_ledger_entries(valid: DataFrame) -> DataFrame:
    """Split orders into a debit (negative `change`) and a credit, with each account's opening balance and component."""
    debit_totals = valid.groupBy("send_no", "send_opening").agg(
        F.expr("sum(CAST(cents AS decimal(19))) AS needed")
    )
    underfunded_accounts = stage(
        debit_totals.filter("needed > send_opening").select("send_no")
    )
    at_risk_orders = lookup(valid, underfunded_accounts.frame, ["send_no"], "left_semi")
    edges = lookup(
        at_risk_orders,
        underfunded_accounts.frame.toDF("receive_no"),
        ["receive_no"],
        "left_semi",
    )
    components = assign_component_ids(
        edges.selectExpr("send_no AS send_id", "receive_no AS receive_id")
    )
    underfunded_accounts.release()
    for role in ("send", "receive"):
        valid = lookup(
            valid,
            components.selectExpr(f"user_id AS {role}_no", "group_id"),
            [f"{role}_no"],
        )
        valid = valid.withColumn(
            f"{role}_circle", F.coalesce("group_id", f"{role}_no")
        ).drop("group_id")
    return valid.selectExpr(
        *_ORDER,
        """stack(2, send_no, send_circle, receive_circle, send_opening, -cents,
                    receive_no, receive_circle, send_circle, receive_opening, cents)
           AS (account_no, circle, other_circle, opening, change)""",
    )


def _find_declined_orders(entries: DataFrame) -> DataFrame:
    """Replay until convergence and return `order_id` and the final `refused` flag of orders declined in any pass."""
    columns = ("order_id", "circle", "other_circle", "refused")
    decisions = stage(
        _replay(entries, None).filter("refused").selectExpr(*columns, "true AS changed")
    )
    while not decisions.frame.filter("changed").isEmpty():
        previous_decisions = decisions.frame
        affected_components = previous_decisions.filter("changed").selectExpr(
            "explode(array(circle, other_circle)) AS circle"
        )
        affected_entries = lookup(
            entries, affected_components.distinct(), ["circle"], "left_semi"
        )
        changed_decisions = _replay(affected_entries, previous_decisions).filter(
            "refused != presumed_refused"
        )
        merged_decisions = (
            changed_decisions.selectExpr(*columns, "true AS changed")
            .unionByName(previous_decisions.selectExpr(*columns, "false AS changed"))
            .groupBy("order_id", "circle", "other_circle")
            .agg(
                F.expr("max_by(refused, changed) AS refused"),
                F.expr("max(changed) AS changed"),
            )
        )
        decisions = decisions.succeeded_by(merged_decisions)
    return decisions.frame


def _replay(entries: DataFrame, decisions: DataFrame | None) -> DataFrame:
    """Re-evaluate every debit, assuming `decisions` for earlier chunks and for credits from other components."""
    if decisions is None:
        provisional_entries = entries.withColumn("presumed_refused", F.lit(False))
    else:
        declined_orders = decisions.filter("refused").selectExpr(
            "order_id", "true AS presumed_refused"
        )
        provisional_entries = entries.join(declined_orders, "order_id", "left").fillna(
            False, ["presumed_refused"]
        )

    prior_chunks_window = (
        Window.partitionBy("account_no")
        .orderBy(CHUNK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_offsets = (
        provisional_entries.filter(IS_SPLIT_COLUMN)
        .groupBy("account_no", CHUNK_COLUMN)
        .agg(F.expr("sum(if(presumed_refused, 0, change)) AS moved"))
        .select(
            "account_no",
            CHUNK_COLUMN,
            F.sum("moved").over(prior_chunks_window).alias("carried"),
        )
        .filter("carried != 0")
    )
    sorted_entries = (
        provisional_entries.join(chunk_offsets, ["account_no", CHUNK_COLUMN], "left")
        .withColumn("opening", F.expr("opening + coalesce(carried, 0)"))
        .repartition("circle", CHUNK_COLUMN)
        .sortWithinPartitions("circle", CHUNK_COLUMN, *_ORDER, "change")
        .select(
            "circle",
            CHUNK_COLUMN,
            "order_id",
            "account_no",
            "opening",
            "change",
            "presumed_refused",
            "other_circle",
        )
    )

    # Defined locally so that it is pickled by value and executors do not need this package installed.
    def with_prior_balance(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_key = None
        balances = {}
        last_debit_id = None
        is_accepted = False
        for batch in batches:
            prior_balances = []
            columns = (column.to_pylist() for column in batch.columns[:7])
            for (
                component_id,
                chunk_id,
                order_id,
                account_no,
                opening_cents,
                change_cents,
                assumed_declined,
            ) in zip(*columns):
                if (component_id, chunk_id) != chunk_key:
                    chunk_key = (component_id, chunk_id)
                    balances = {}
                    last_debit_id = None
                prior_balances.append(balances.setdefault(account_no, opening_cents))
                if change_cents < 0:
                    last_debit_id = order_id
                    is_accepted = balances[account_no] + change_cents >= 0
                elif order_id != last_debit_id:
                    is_accepted = not assumed_declined
                if is_accepted:
                    balances[account_no] += change_cents
            yield batch.append_column(
                "prior_cents", pa.array(prior_balances, pa.int64())
            )

    replayed_entries = sorted_entries.mapInArrow(
        with_prior_balance, f"{sorted_entries.schema.toDDL()}, prior_cents bigint"
    )
    return replayed_entries.filter("change < 0").selectExpr(
        "*", "-change > prior_cents AS refused"
    )
