import random
from decimal import Decimal

import pytest

from compare import diff
from quarry.operators.multisets import matched_copies, unmatched_rows


def test_multisets(spark):
    schema = "a int, b string"
    left = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "x"), (3, "y")], schema)
    right = spark.createDataFrame([(1, None), (2, "x"), (2, "x"), (3, "y")], schema)
    found = {tuple(r) for r in unmatched_rows(matched_copies(left, right)).collect()}
    assert found == {(1, None, "source", 2), (2, "x", "target", 1)}
    assert unmatched_rows(matched_copies(left, left)).count() == 0
