"""Test sorting and grouping of integer rows against Python built-ins."""

from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from txlens.llm.arrays import (
    count_distinct_rows,
    distinct_rows,
    argsort_rows,
    lexsort_rows,
)

SMALL = st.integers(0, 3)
ANY = st.integers(-(2**63), 2**63 - 1) | st.just(1)
ROWS = st.lists(st.tuples(SMALL, SMALL, SMALL)) | st.lists(
    st.tuples(SMALL, ANY, st.integers(0, 2**57) | SMALL)
)


def columns_of(rows):
    return list(np.array(rows, np.int64).reshape(-1, 3).T)


def columns_to_rows(columns):
    return list(zip(*(column.tolist() for column in columns)))


def unsigned(row):
    return [value % 2**64 for value in row]


@given(ROWS)
def test_sort_is_stable_and_uses_unsigned_order(rows):
    assert argsort_rows(columns_of(rows)).tolist() == sorted(
        range(len(rows)), key=lambda index: unsigned(rows[index])
    )
    assert columns_to_rows(lexsort_rows(columns_of(rows))) == sorted(rows, key=unsigned)


@given(ROWS)
def test_distinct_rows_returns_unique_rows_and_inverse_indices(rows):
    distinct, inverse_indices = distinct_rows(columns_of(rows))
    assert columns_to_rows(distinct) == sorted(set(rows), key=unsigned)
    assert columns_to_rows([column[inverse_indices] for column in distinct]) == rows


@given(ROWS, st.booleans())
def test_counts_distinct_rows_with_optional_weights(rows, is_weighted):
    weights = np.arange(1, len(rows) + 1) if is_weighted else None
    expected = Counter(
        row
        for weight, row in enumerate(rows, 1)
        for _ in range(weight if is_weighted else 1)
    )
    distinct, counts = count_distinct_rows(columns_of(rows), weights)
    assert columns_to_rows([*distinct, counts]) == [
        (*row, expected[row]) for row in sorted(expected, key=unsigned)
    ]
