import datetime as dt
import random

import pytest

from quarry.operators.asof import as_of_join


@pytest.mark.parametrize("slice_by", ["day", "month", "year"])
def test_equals_search_row_by_row(spark, slice_by):
    rng = random.Random(2)
    time = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randint(0, 24 * 90))
    left = [(n, rng.choice(["a", "b", None]), rng.choice([time(), time(), None]), "extra") for n in range(400)]
    right = [(rng.choice(["a", "b", None]), rng.choice([time(), None]), rng.choice([1, 2, None]), rng.randint(0, 9)) for _ in range(60)]
    right += right[:5] + [("c", time(), 1, 1)]

    def known(key, at):
        found = [(t, v is not None, v or 0, w) for k, t, v, w in right if key is not None and k == key and at is not None and t is not None and t <= at]
        return (max(found)[0], max(found)[2] if max(found)[1] else None, max(found)[3]) if found else (None, None, None)

    rows = as_of_join(spark.createDataFrame(left, "id int, key string, at timestamp_ntz, value string"),
                      spark.createDataFrame(right, "key string, at timestamp_ntz, price int, other int"), "at", ["price", "other"], ["key"], slice_by=slice_by)
    assert rows.columns == ["id", "key", "at", "value", "known_at", "price", "other"]
    assert sorted(map(tuple, rows.collect())) == [(*row, *known(row[1], row[2])) for row in left]


def test_without_keys_and_without_rows(spark):
    left = spark.createDataFrame([(1, dt.date(2024, 5, 1)), (2, dt.date(2023, 1, 1))], "id int, day date")
    right = spark.createDataFrame([(dt.date(2024, 1, 31), 7)], "day date, rate int")
    assert sorted(r["rate"] or 0 for r in as_of_join(left, right, "day", ["rate"]).collect()) == [0, 7]
    assert [r["rate"] for r in as_of_join(left, right.limit(0), "day", ["rate"]).collect()] == [None, None]
    assert as_of_join(left.limit(0), right, "day", ["rate"]).collect() == []
