import numpy as np
import pandas as pd
import pytest

from ohlcspark.plans import candles as jobs
from ohlcspark.plans.common import candles as clean_candles
from tests import pandas_reference as ref

JOBS = [
    "prev_return", "prev_change", "sma", "ema", "macd", "rsi", "stoch_k", "stoch_d", "stoch_rsi",
    "mfi", "atr", "adx", "rate_of_change", "bollinger", "adl", "chaikin", "rolling_mean", "cci",
]


@pytest.fixture(scope="module")
def expected(spark, sf001):
    c = clean_candles(spark, sf001).drop("_day").toPandas()
    return ref.all_indicators(c).set_index(["symbol", "date"]).sort_index()


def compare(got: pd.DataFrame, exp: pd.DataFrame, rtol=1e-7):
    got = got.set_index(["symbol", "date"]).sort_index()
    assert len(got) == len(exp)
    for col in got.columns:
        a = got[col].to_numpy(dtype="float64", na_value=np.nan)
        b = exp.loc[got.index, col].to_numpy(dtype="float64")
        scale = np.nanmax(np.abs(b)) if np.isfinite(b).any() else 1.0
        bad_null = np.isnan(a) != np.isnan(b)
        assert not bad_null.any(), f"{col}: {bad_null.sum()} null mismatches, first at {got.index[bad_null][:3].tolist()}"
        ok = np.isclose(a, b, rtol=rtol, atol=1e-9 * scale, equal_nan=True)
        assert ok.all(), f"{col}: {(~ok).sum()} value mismatches, e.g. {a[~ok][:3]} vs {b[~ok][:3]}"


@pytest.mark.parametrize("name", JOBS)
def test_indicator_matches_pandas(spark, sf001, expected, small_blocks, name):
    compare(getattr(jobs, name)(spark, sf001).toPandas(), expected)


def test_results_do_not_depend_on_block_size(spark, sf001):
    spark.conf.set("ohlcspark.block_rows", "150")
    try:
        small = jobs.adx(spark, sf001).toPandas().set_index(["symbol", "date"]).sort_index()
    finally:
        spark.conf.unset("ohlcspark.block_rows")
    big = jobs.adx(spark, sf001).toPandas().set_index(["symbol", "date"]).sort_index()
    assert np.allclose(small.to_numpy(float), big.to_numpy(float), rtol=1e-9, equal_nan=True)
