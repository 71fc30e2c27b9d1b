"""Tests that distributed settlement matches a sequential reference implementation."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal
from unittest.mock import patch

import pytest

from tests.tables import at, frame, collect_rows
from txlens.model import ACCOUNT_SCHEMA, ORDER_SCHEMA
from txlens.operators import settlement
from txlens.operators.settlement import settle_orders
from txlens.sources import datasets


def _cents(amount):
    if amount is None or not math.isfinite(amount):
        return 0
    return int((Decimal(str(amount)) * 100).to_integral_value(ROUND_HALF_UP))


def settle_sequentially(orders, accounts):
    balances = {
        account_no: _cents(balance)
        for account_no, balance in collect_rows(
            accounts, "account_no", "opening_balance"
        )
    }
    outcomes = []
    sorted_orders = collect_rows(
        orders, "ordered_at", "order_id", "send_no", "receive_no", "amount"
    )
    for _, order_id, payer, payee, amount in sorted_orders:
        cents = _cents(amount)
        if (
            payer not in balances
            or payee not in balances
            or payer == payee
            or cents <= 0
        ):
            outcomes.append((order_id, "invalid", None))
        elif cents > balances[payer]:
            outcomes.append((order_id, "no_funds", balances[payer]))
        else:
            outcomes.append((order_id, "accepted", balances[payer]))
            balances[payer] -= cents
            balances[payee] += cents
    return sorted(outcomes)


def check_settlement(orders, accounts, **options):
    outcomes = collect_rows(
        settle_orders(orders, accounts, **options), "order_id", "status", "prior_cents"
    )
    assert outcomes == settle_sequentially(orders, accounts)
    return [status for _, status, _ in outcomes]


def make_settlement_inputs(spark, opening_balances, payments):
    accounts = [
        {"account_no": account_no, "opening_balance": balance}
        for account_no, balance in enumerate(opening_balances)
    ]
    orders = [
        {
            "order_id": order_id,
            "send_no": payer,
            "receive_no": payee,
            "amount": amount,
            "ordered_at": at(),
        }
        for order_id, (payer, payee, amount) in enumerate(payments)
    ]
    return frame(spark, orders, ORDER_SCHEMA), frame(spark, accounts, ACCOUNT_SCHEMA)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_matches_sequential_settlement(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    statuses = check_settlement(
        datasets.orders(spark, data_dir), datasets.accounts(spark, data_dir)
    )
    assert set(statuses) == {"accepted", "no_funds", "invalid"}


def test_rejection_cascades_and_frees_funds_for_later_orders(spark):
    payments = [(0, 1, 10.0), (1, 2, 10.0), (2, 3, 11.0), (2, 4, 1.0), (4, 0, 1.0)]
    statuses = check_settlement(
        *make_settlement_inputs(spark, [9.99, 0.0, 1.0, 0.0, 0.0], payments)
    )
    assert statuses == ["no_funds", "no_funds", "no_funds", "accepted", "accepted"]


def test_hot_account_with_insufficient_funds_is_replayed_in_chunks(
    spark, without_broadcast
):
    rng = random.Random(3)
    payments = [
        (*rng.choice([(0, 1), (0, 2), (0, 3), (1, 0)]), float(rng.randint(1, 20)))
        for _ in range(200)
    ]
    statuses = check_settlement(
        *make_settlement_inputs(spark, [500.0, 9000.0, 0.0, 0.0], payments),
        chunk_rows=40,
    )
    assert statuses.count("no_funds") > 20


@pytest.mark.parametrize(("chunk_rows", "most_passes"), [(50_000, 3), (1000, 9)])
def test_replay_count_is_bounded_for_retry_loops_and_cascading_rejections(
    spark, chunk_rows, most_passes
):
    retries = [(i % 2, 1 - i % 2, 5.0) for i in range(2000)]
    chain = [(i, i + 1, 5.0) for i in range(2, 30)]
    with patch.object(settlement, "_replay", wraps=settlement._replay) as replay_spy:
        statuses = check_settlement(
            *make_settlement_inputs(spark, [0.0] * 31, retries + chain),
            chunk_rows=chunk_rows,
        )
    assert set(statuses) == {"no_funds"} and replay_spy.call_count <= most_passes
