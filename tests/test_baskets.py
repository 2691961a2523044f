"""Test that the basket state carried between iterations does not grow with basket size."""

import numpy as np

from tests.helpers import assert_rows_equal, make_vector_df
from tricurve.models import pursuit
from tricurve.models.baskets import greedy_baskets
from tricurve.runtime import checkpoint


def test_basket_state_is_one_vector_regardless_of_size(spark, monkeypatch):
    def record_checkpoint(state):
        states.append(checkpoint(state))
        return states[-1]

    states = []
    monkeypatch.setattr(pursuit, "checkpoint", record_checkpoint)
    targets, candidates = (
        make_vector_df(spark, vectors)
        for vectors in ({"x": [1, 1, 1]}, dict(zip("abc", np.eye(3))))
    )
    expected = [
        ("x", size, key, (size / 3) ** 0.5) for size, key in enumerate("abc", 1)
    ]
    assert_rows_equal(greedy_baskets(targets, candidates, 3), expected)
    assert states[-1].first().picked == [1, 1, 1]
