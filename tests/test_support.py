"""Test the assert_same_rows helper that the other tests rely on."""

import pytest

from tests.support import assert_same_rows


def make_response(request_id, probability, text="yes"):
    return {
        "answer": {"probabilities": [probability], "text": text},
        "request_id": request_id,
    }


def test_ignores_row_order_and_nested_float_rounding_errors():
    noisy_rows = [make_response(1, 0.1 + 1e-15), make_response(2, 0.1 - 1e-15)]
    assert_same_rows(noisy_rows, [make_response(2, 0.1), make_response(1, 0.1)])


@pytest.mark.parametrize(
    "other",
    [make_response(1, 0.100001), make_response(1, 0.1, "no"), make_response(2, 0.1)],
)
def test_detects_mismatch_at_any_nesting_depth(other):
    with pytest.raises(AssertionError):
        assert_same_rows([make_response(1, 0.1)], [other])
