import numpy as np
import pandas as pd
import pytest

from ohlcspark.operators import features as feat
from ohlcspark.plans import pairs
from ohlcspark.plans.common import candles as clean_candles
from tests import pandas_reference as ref

H = ("ST", "MT", "LT")


def default_set_names() -> dict[str, str]:
    """Feature name of the default set -> column of the pandas reference."""
    m = {"RAW_prev_return": "prev_return", "MA_SMA_daily_LT": "sma_1440", "MA_EMA_daily_LT": "ema_1440"}
    groups = [
        ("MA_SMA_{h}", "sma_{n}", (3, 50, 200)), ("MA_EMA_{h}", "ema_{n}", (5, 50, 200)),
        ("OSC_RSI_{h}", "rsi_{n}", (7, 14, 50)), ("OSC_STOCH_K_{h}", "stoch_k_{n}", (5, 14, 50)),
        ("OSC_STOCH_D_{h}", "stoch_d_{n}", (5, 14, 50)), ("OSC_STOCH_RSI_{h}", "stoch_rsi_{n}", (5, 14, 50)),
        ("OSC_MFI_{h}", "mfi_{n}", (14, 28, 50)), ("MOM_ATR_{h}", "atr_{n}", (14, 50, 100)),
        ("MOM_ADX_{h}", "adx_{n}", (14, 50, 100)), ("MOM_ROC_{h}", "roc_{n}", (14, 50, 100)),
        ("BOL_BB_UPPER_{h}", "bb_upper_{n}", (10, 20, 50)), ("BOL_BB_MIDDLE_{h}", "bb_middle_{n}", (10, 20, 50)),
        ("BOL_BB_LOWER_{h}", "bb_lower_{n}", (10, 20, 50)), ("BOL_width_{h}", "bb_width_{n}", (10, 20, 50)),
        ("VOL_ADL_{h}", "adl_mean_{n}", (10, 50, 200)), ("VOL_CHAIKIN_{h}", "chaikin_mean_{n}", (10, 50, 200)),
        ("TREND_CCI_{h}", "cci_{n}", (20, 50, 100)),
    ]
    for ours, theirs, periods in groups:
        for h, n in zip(H, periods):
            m[ours.format(h=h)] = theirs.format(n=n)
    for h, (f, s, g) in zip(H, ((3, 10, 6), (12, 26, 9), (60, 240, 30))):
        m[f"OSC_MACD_{h}"] = f"macd_{f}_{s}"
        m[f"OSC_MACD_SIGNAL_{h}"] = f"macd_signal_{f}_{s}_{g}"
    return m


def test_default_set_has_sixty_named_columns():
    assert len(feat.MULTITIMEFRAME_COLUMNS) == 60 == len(set(feat.MULTITIMEFRAME_COLUMNS))
    assert set(default_set_names()) == set(feat.MULTITIMEFRAME_COLUMNS)
    assert len(feat.LEGACY_COLUMNS) == 38 == len(set(feat.LEGACY_COLUMNS))


def test_default_set_matches_pandas_and_drops_warmup(spark, sf001, small_blocks):
    c = clean_candles(spark, sf001).drop("_day").toPandas()
    exp = ref.all_indicators(c)
    names = default_set_names()
    exp = exp.rename(columns={v: k for k, v in names.items()})[["symbol", "date", *names]]
    exp = exp.dropna().set_index(["symbol", "date"]).sort_index()
    got = pairs.multitimeframe_features(spark, sf001).toPandas().set_index(["symbol", "date"]).sort_index()
    assert len(exp) > 0
    assert got.index.equals(exp.index)
    for col in names:
        a, b = got[col].to_numpy(float), exp[col].to_numpy(float)
        scale = np.nanmax(np.abs(b)) or 1.0
        assert np.allclose(a, b, rtol=1e-7, atol=1e-9 * scale), col


def test_pair_table_joins_on_time_and_splits_in_order(spark, sf001):
    t = pairs.benchmark_panel(spark, sf001).select("symbol", "date", "split", "close_x", "close_y").toPandas()
    assert len(t) > 0
    assert not t.duplicated(["symbol", "date"]).any()
    order = {"train": 0, "valid": 1, "test": 2}
    for _, g in t.groupby("symbol"):
        g = g.sort_values("date")
        assert g.split.map(order).is_monotonic_increasing
        n = len(g)
        n_test = -(-n * 15 // 100)
        assert (g.split == "test").sum() == n_test
        assert (g.split == "valid").sum() == -(-(n - n_test) * 20 // 100)
    bench = clean_candles(spark, sf001).filter("symbol = 'BTC_USDT'").select("date", "close").toPandas()
    merged = t.merge(bench, on="date")
    assert len(merged) == len(t)
    assert np.allclose(merged.close_x, merged.close)


@pytest.mark.parametrize("fn", ["align_pair", "join_pair"])
def test_align_and_join_stay_inside_common_span(spark, sf001, fn):
    df = getattr(pairs, fn)(spark, sf001).toPandas()
    c = clean_candles(spark, sf001).select("symbol", "date").toPandas()
    span = c.groupby("symbol").date.agg(["min", "max"])
    b = span.loc["BTC_USDT"]
    for sym, g in df.groupby("symbol"):
        lo, hi = max(span.loc[sym, "min"], b["min"]), min(span.loc[sym, "max"], b["max"])
        assert g.date.min() >= lo and g.date.max() <= hi
