"""Tests for ledger overflow handling, using synthetic extreme amounts."""

import pytest
from pyspark.errors import PySparkException

from tests.tables import frame, collect_rows, transfer
from txlens.model import ACCOUNT_SCHEMA
from txlens.operators.ledger import (
    closing_balances,
    daily_balances,
    compute_interbank_flows,
    find_overdrafts,
    running_balance,
)


@pytest.fixture
def accounts(spark):
    return frame(
        spark,
        [{"account_id": "a", "account_no": 1, "opening_balance": 1.0}],
        ACCOUNT_SCHEMA,
    )


def test_balances_ignore_transfers_between_unknown_accounts(spark, accounts):
    extreme_transfers = [
        transfer("x", "y", 1e18),
        transfer("y", "z", 9e16),
        transfer("y", "z", 9e16),
    ]
    history = frame(spark, [*extreme_transfers, transfer("a", "x", 3.0)])
    assert collect_rows(
        running_balance(history, accounts), "user_id", "balance_cents"
    ) == [("a", -200)]
    assert collect_rows(
        find_overdrafts(running_balance(history, accounts)),
        "amount_cents",
        "prior_cents",
    ) == [(300, 100)]
    assert collect_rows(
        daily_balances(history, accounts, days=2), "out_cents", "closing_cents"
    ) == [(0, 100), (300, -200)]
    assert collect_rows(closing_balances(history, accounts), "closing_cents") == [
        (-200,)
    ]


@pytest.mark.parametrize("report", [running_balance, daily_balances, closing_balances])
def test_balance_overflow_raises_error_with_account_id(spark, accounts, report):
    with pytest.raises(PySparkException, match="transfers of a are too large"):
        report(frame(spark, [transfer("x", "a", 1e18)]), accounts).collect()


def test_interbank_overflow_nulls_only_affected_flows(spark):
    flows = [
        ("p", "q", 1e18),
        ("q", "p", 2.0),
        ("p", "r", 9e16),
        ("p", "r", 9e16),
        ("r", "p", 9e16),
    ]
    flows += [
        ("q", "r", 1e30),
        ("q", "r", -1e300),
        ("q", "s", 1e30),
        ("s", "q", 1e40),
        ("r", "s", 0.125),
    ]
    rows = [
        transfer("x", "y", amount, send_entity=source, receive_entity=target)
        for source, target, amount in flows
    ]
    columns = (
        "first_bank",
        "second_bank",
        "forward_cents",
        "backward_cents",
        "net_cents",
    )
    assert collect_rows(compute_interbank_flows(frame(spark, rows)), *columns) == [
        ("p", "q", None, 200, None),
        ("p", "r", None, 9 * 10**18, None),
        ("q", "r", None, 0, None),
        ("q", "s", None, None, None),
        ("r", "s", 13, 0, 13),
    ]
