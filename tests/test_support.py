"""Tests for assert_same_rows, the comparison helper that most other tests rely on."""

import math

import pyarrow as pa
import pytest

from tests.support import assert_same_rows

SAMPLE_DATA = {"name": ["a", None, "a"], "value": [1.0, math.nan, None]}


def test_ignores_row_order_and_rounding_errors():
    assert_same_rows(
        pa.table({"name": [None, "a", "a"], "value": [math.nan, None, 1 + 1e-9]}),
        pa.table(SAMPLE_DATA),
    )


@pytest.mark.parametrize(
    "change",
    [
        {"name": ["a", "", "a"]},
        {"name": ["a", None, "b"]},
        {"value": [1.0, None, None]},
        {"value": [1.00001, math.nan, None]},
        {"value": pa.array([1.0, math.nan, None], pa.float32())},
        {"name": ["a", None, "a", None], "value": [1.0, math.nan, None, math.nan]},
        {"other": [1, 2, 3]},
    ],
)
def test_detects_data_and_schema_differences(change):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(SAMPLE_DATA | change), pa.table(SAMPLE_DATA))
