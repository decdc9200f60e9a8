"""Test that ``assert_tables_equal``, which other tests rely on, detects real differences."""

from __future__ import annotations

import pyarrow as pa
import pytest

from tests.comparing import assert_tables_equal

ROWS = {
    "key": ["a", "a", None],
    "n": [1, 1, 2],
    "mean": [0.3, 0.3, None],
    "p_value": [0.5, 0.5, 1e-80],
}


def test_ignores_row_order_and_floating_point_error():
    assert_tables_equal(
        pa.table(ROWS).take([2, 0, 1]),
        pa.table(ROWS | {"mean": [0.1 + 0.2, 0.3, None]}),
    )


@pytest.mark.parametrize(
    "change",
    [
        {"key": ["a", "A", None]},
        {"n": [1.0, 1.0, 2.0]},
        {"mean": [0.3, 0.3, 0.0]},
        {"mean": [0.3, 0.300001, None]},
        {"p_value": [0.5, 0.5, 0.0]},
        {"extra": [1, 2, 3]},
    ],
)
def test_detects_value_and_schema_differences(change):
    with pytest.raises(AssertionError):
        assert_tables_equal(pa.table(ROWS), pa.table(ROWS | change))
