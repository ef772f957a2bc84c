"""Candle jobs on a small market whose results can be worked out by hand. All prices are made up for the tests."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from ohlcspark.operators import indicators as ind
from ohlcspark.operators import prep
from ohlcspark.plans import candles as cj
from ohlcspark.plans import pairs as pj
from ohlcspark.plans import prep as pp
from ohlcspark.plans import trades as tj
from ohlcspark.functions.series import finish, positioned
from ohlcspark.sources.tables import KLINE_SCHEMA, TRADE_SCHEMA

START = datetime(2026, 3, 4, 12)
# Minute of each candle and its close: an unchanged close, a hole, a small rise; a pair with one candle; a longer one.
CLOSES = {
    "A_USDT": [(0, 100.0), (1, 100.0), (2, 101.0), (5, 99.0), (6, 99.5), (7, 99.55)],
    "B_FDUSD": [(3, 7.0)],
    "C_USDT": [(k, 50.0 + k % 3 * 0.5) for k in range(15)],
    "BTC_USDT": [(k, 1000.0 + k) for k in range(1, 9)],
}


def minute(k):
    return START + timedelta(minutes=k)


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("market"))

    def rows(symbols):
        for symbol in symbols:
            for k, close in CLOSES[symbol]:
                early = (symbol, minute(k), close, close + 9, close - 1, close - 0.5, 1.0, minute(k + 1), 1.0, 1, 1.0, minute(k))
                yield early if (symbol, k) == ("A_USDT", 2) else (*early[:3], close + 1, *early[4:])
                yield symbol, minute(k), close, close + 1, close - 1, close, 2.0 + k, minute(k + 1), 1.0, 1, 1.0, minute(k + 2)
        yield symbols[0], minute(50), 5.0, 4.0, 6.0, 5.0, 1.0, minute(51), 1.0, 1, 1.0, minute(52)

    spark.createDataFrame(list(rows(["A_USDT", "B_FDUSD", "C_USDT"])), KLINE_SCHEMA).write.parquet(f"{base}/klines.parquet")
    spark.createDataFrame(list(rows(["BTC_USDT"])), KLINE_SCHEMA).write.parquet(f"{base}/bench_klines.parquet")
    spark.createDataFrame([("A_USDT",), ("B_FDUSD",)], "symbol string").write.parquet(f"{base}/markets.parquet")
    return base


def column(df, name, symbol="A_USDT"):
    return [r[name] for r in df.filter(f"symbol = '{symbol}'").orderBy("date").collect()]


def test_labels(spark, market, small_blocks):
    spark.conf.set("ohlcspark.block_rows", "2")
    assert column(cj.label_next_close(spark, market), "target") == [100.0, 101.0, 99.0, 99.5, 99.55, None]
    assert column(cj.label_next_ratio(spark, market), "target")[:5] == pytest.approx([1.0, 1.01, 99 / 101, 99.5 / 99, 99.55 / 99.5])
    assert column(cj.label_next_bps(spark, market), "target")[:5] == pytest.approx([0.0, 100.0, -198.019802, 50.505051, 5.025126])
    assert column(cj.label_direction(spark, market), "target") == [0, 1, 0, 1, 1, None]
    assert column(cj.label_fee_aware(spark, market), "target") == [0, 1, 0, 1, 0, None]
    flags = cj.label_move_flags(spark, market)
    assert column(flags, "is_big_increase") == [False, True, False, True, False, False]
    assert column(flags, "is_drawdown") == [False, False, True, False, False, False]
    assert column(flags, "is_drawdown", "B_FDUSD") == [False]
    for job in (cj.label_next_close, cj.label_next_ratio, cj.label_next_bps, cj.label_direction, cj.label_fee_aware):
        assert column(job(spark, market), "target", "B_FDUSD") == [None]
    labelled = cj.drop_unlabeled_job(spark, market)
    assert column(labelled, "close") == [100.0, 100.0, 101.0, 99.0, 99.5] and column(labelled, "close", "B_FDUSD") == []


def test_coverage_span_and_splits(spark, market):
    found = {r.symbol: tuple(r)[1:] for r in cj.candle_coverage(spark, market).collect()}
    assert found["A_USDT"] == (minute(0), minute(7), 6) and found["B_FDUSD"] == (minute(3), minute(3), 1)
    assert tuple(cj.common_span(spark, market).first()) == (minute(3), minute(3), 4)
    assert column(cj.with_position_job(spark, market), "position") == [0, 1, 2, 3, 4, 5]
    split = cj.holdout_split_job(spark, market)
    assert column(split, "split") == ["train"] * 4 + ["test"] * 2 and column(split, "split", "B_FDUSD") == ["test"]
    # The first five of six candles count; two of their four moves beat 4, 32 and 40 bps alike.
    shares = [r for r in cj.big_move_share(spark, market).orderBy("fee_bps").collect() if r.symbol == "A_USDT"]
    assert [(r.fee_bps, r.threshold_bps, r.n_rows, r.share_pct) for r in shares] == [(1, 4, 5, 40.0), (8, 32, 5, 40.0), (10, 40, 5, 40.0)]


def test_filters_keep_their_bounds_and_drop_missing_values(spark, market):
    c = cj.candles(spark, market).filter("symbol = 'A_USDT'")
    kept = cj.clip_time_range(c, str(minute(1)), str(minute(5)))
    assert [r.date for r in kept.orderBy("date").collect()] == [minute(1), minute(2), minute(5)]
    df = spark.createDataFrame([(1, 1.0, None), (2, None, 1.0), (3, float("nan"), 1.0), (4, 1.0, 1.0)], "k int, a double, b double")
    assert [r.k for r in cj.drop_incomplete(df, ["a"]).collect()] == [1, 4]
    assert [r.k for r in cj.drop_incomplete(df, ["a", "b"]).collect()] == [4]


def test_raw_panel_has_every_version_of_usdt_pairs(spark, market):
    panel = cj.read_candles(spark, market)
    assert {r.symbol for r in panel.select("symbol").distinct().collect()} == {"A_USDT", "C_USDT", "BTC_USDT"}
    assert panel.filter("symbol = 'A_USDT'").count() == 13  # two versions of six candles and one invalid row


def test_windows_of_two_rows(spark, market):
    rows, lay = positioned(cj.candles(spark, market), after=2, block_rows=3)
    found = finish(prep.sequence_windows(rows, lay, ["close", "volume"], 2, "close")).filter("symbol = 'A_USDT'").orderBy("date").collect()
    assert found[0].x == [[100.0, 2.0], [100.0, 3.0]] and found[0].y == 101.0
    assert found[3].x == [[99.0, 7.0], [99.5, 8.0]] and found[3].y == 99.55
    assert found[4].y is None and found[5].x[1] == [None, None]


def test_naive_baselines(spark, market):
    # 14 labelled rows make blocks of two; the first validation row of each fold is skipped.
    closes = [close for _, close in CLOSES["C_USDT"]]
    constant = {r.fold: (r.n, r.rmse) for r in pp.constant_baseline(spark, market).filter("symbol = 'C_USDT'").collect()}
    persistence = {r.fold: (r.n, r.rmse) for r in pp.persistence_baseline(spark, market).filter("symbol = 'C_USDT'").collect()}
    for fold, row in ((0, 9), (1, 11), (2, 13)):
        assert constant[fold] == (1, pytest.approx(abs(closes[row + 1] / closes[row] - 1)))
        assert persistence[fold] == (1, pytest.approx(abs(closes[row + 1] - closes[row])))


def test_pairs_are_clipped_to_the_common_span_and_joined_on_time(spark, market):
    legs = pj.align_pair(spark, market)
    assert [r.date for r in legs.filter("symbol = 'A_USDT' and leg = 'traded'").orderBy("date").collect()] == [minute(k) for k in (1, 2, 5, 6, 7)]
    assert legs.filter("symbol = 'A_USDT' and leg = 'benchmark'").count() == 7
    joined = pj.join_pair(spark, market)
    assert column(joined, "close_x") == [1001.0, 1002.0, 1005.0, 1006.0, 1007.0] and column(joined, "close_y") == [100.0, 101.0, 99.0, 99.5, 99.55]
    assert column(joined, "close_x", "B_FDUSD") == [1003.0]


def test_caller_supplied_features_on_both_legs(spark, market):
    def twice(frame: pd.DataFrame) -> pd.DataFrame:
        frame["twice"] = frame["close"] * 2
        return frame

    found = pp.custom_features(spark, market, twice, {"twice": "double"}, 0)
    assert column(found, "twice_y") == [200.0, 202.0, 198.0, 199.0, 199.1] and column(found, "twice_x")[0] == 2002.0
    assert column(found, "split") == ["train", "train", "train", "valid", "test"]


def test_candles_from_trades_take_ties_by_trade_id(spark, tmp_path):
    at = START + timedelta(seconds=5)
    trades = [(2, "A_USDT", 11.0, 1.0, None, at, None, at), (1, "A_USDT", 10.0, 2.0, None, at, None, at), (1, "A_USDT", 10.0, 2.0, None, at, None, at),
              (3, "A_USDT", 9.0, 3.0, 27.0, at + timedelta(seconds=54), True, at), (4, "A_USDT", 8.0, 1.0, 8.0, at + timedelta(seconds=55), True, at)]
    spark.createDataFrame(trades, TRADE_SCHEMA).write.parquet(f"{tmp_path}/trades.parquet")
    found = [tuple(r) for r in tj.build_candles_from_trades(spark, str(tmp_path)).orderBy("date").collect()]
    assert found == [("A_USDT", minute(0), 10.0, 11.0, 9.0, 9.0, 6.0, 58.0, 3), ("A_USDT", minute(1), 8.0, 8.0, 8.0, 8.0, 1.0, 8.0, 1)]
    kept = tj.ingest_trades(spark, str(tmp_path))
    assert kept.count() == 4 and kept.filter("trade_id = 4").first().late_s == -55.0


def test_empty_tables_are_ingested(spark, tmp_path):
    for name, schema in (("klines", KLINE_SCHEMA), ("bench_klines", KLINE_SCHEMA), ("trades", TRADE_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert cj.ingest_klines(spark, str(tmp_path)).count() == 0 and tj.ingest_trades(spark, str(tmp_path)).count() == 0


def test_causal_stochastic_rsi(spark, small_blocks):
    spark.conf.set("ohlcspark.block_rows", "150")
    draw = np.random.default_rng(11)
    close = 100 + np.cumsum(draw.normal(size=400))
    close[200:260] = close[200]
    df = spark.createDataFrame([("A", minute(k), float(c)) for k, c in enumerate(close)], "symbol string, date timestamp_ntz, close double")
    rows, lay = positioned(df, before=ind.halo_causal_stoch_rsi(14), block_rows=150)
    found = finish(ind.add_causal_stoch_rsi(rows, lay, (5, 14))).orderBy("date").toPandas()
    move = pd.Series(close).diff()
    for n in (5, 14):
        gain, loss = (side.where(move.notna()).ewm(alpha=1 / n).mean() for side in (move.clip(lower=0), -move.clip(upper=0)))
        rsi = 100 * gain / (gain + loss)
        low, high = rsi.rolling(n).min(), rsi.rolling(n).max()
        scaled = ((rsi - low) / (high - low)).where(high - low >= 1e-6)
        expected = pd.Series([scaled[k - n + 1 : k + 1].mean(skipna=False) if k >= n - 1 else np.nan for k in range(400)])
        assert expected.isna().sum() > 30 and np.allclose(found[f"stoch_rsi_{n}"].astype(float), expected, atol=1e-6, equal_nan=True)
