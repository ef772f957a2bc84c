"""Long windows and deviations, where rounding or odd values could show."""

import numpy as np
from pyspark.sql import functions as F

from ohlcspark.functions.ewm import spread
from ohlcspark.functions.series import finish, positioned, rolling_mean, rolling_sum


def test_small_values_after_a_huge_one_stay_exact(spark):
    n, values = 300, [1e17, *[0.5] * 1000]
    df = spark.createDataFrame([("A", k, v) for k, v in enumerate(values)], "symbol string, k long, x double").withColumn(
        "date", F.timestamp_seconds("k").cast("timestamp_ntz"))
    laid, lay = positioned(df, before=n - 1, block_rows=400)
    found = finish(laid.withColumns({"total": rolling_sum("x", lay, n), "mean": rolling_mean("x", lay, n)})).orderBy("k").collect()
    assert [r.k for r in found] == list(range(len(values)))
    assert all(r.mean is None for r in found[: n - 1]) and found[n - 1].mean > 1e14
    assert {(r.total, r.mean) for r in found[n:]} == {(0.5 * n, 0.5)}


def test_spread_equals_its_definition():
    x = np.random.default_rng(2).normal(size=5000)
    x[[7, 8, 4000]] = np.nan
    x[100:200] = 3.0
    found = spread(x, 50)
    for k in (0, 1, 8, 9, 49, 170, 2047, 2048, 4000, 4999):
        frame = x[max(k - 49, 0) : k + 1]
        frame = frame[~np.isnan(frame)]
        width = np.abs(frame - frame.mean()).mean()
        want = (x[k] - frame.mean()) / width if width else np.nan
        assert np.isclose(found[k], want, equal_nan=True)
