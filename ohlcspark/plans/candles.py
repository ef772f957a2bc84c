"""Candle jobs: ingest, coverage, positions, indicators, labels and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcspark.functions.series import POS, NROWS, finish, with_position
from ohlcspark.operators import indicators as ind
from ohlcspark.operators import labels as lab
from ohlcspark.operators import splits as spl
from ohlcspark.operators import summary as summ
from ohlcspark.operators.reversal import parabolic_stop
from ohlcspark.plans.common import block_rows, candles, indicator_job, laid_out, output_dir
from ohlcspark.sources import klines as kl
from ohlcspark.sources.tables import CANDLE_COLUMNS

# ---------------------------------------------------------------- ingest


def ingest_klines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate raw klines of all pairs and the benchmark, quarantine invalid rows, keep the
    last-fetched valid version of each candle and publish the candle table by symbol."""
    raw = kl.read_raw_klines(spark, kl.raw_kline_paths(base_dir))
    kl.write_rejects(kl.kline_rejects(raw), output_dir(spark, base_dir, "ingest_rejects"))
    path = output_dir(spark, base_dir, "candles")
    clean = kl.clean_candles(raw)
    kl.write_candle_table(clean, path)
    return kl.read_candle_table(spark, path, clean.schema)


def kline_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of the kline ingest: each invalid raw row with the first rule it breaks."""
    raw = kl.read_raw_klines(spark, kl.raw_kline_paths(base_dir))
    path = output_dir(spark, base_dir, "kline_rejects")
    rejects = kl.kline_rejects(raw)
    kl.write_rejects(rejects, path)
    cols = ["symbol", "open_time", "open", "high", "low", "close", "volume", "fetched_at", "reason"]
    return spark.read.schema(rejects.schema).parquet(path).select(*cols)


def read_candles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw candle panel of the USDT-quoted pairs, every fetched version kept."""
    return kl.read_candles(kl.read_raw_klines(spark, kl.raw_kline_paths(base_dir)), "USDT")


# ---------------------------------------------------------------- coverage and positions


def candle_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.coverage(candles(spark, base_dir))


def common_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return summ.common_span(candles(spark, base_dir))


def with_position_job(spark: SparkSession, base_dir: str) -> DataFrame:
    c = with_position(candles(spark, base_dir).select("symbol", "date", kl.DAY))
    return c.select("symbol", "date", F.col(POS).alias("position"), F.col(NROWS).alias("n_rows"))


CLIP_START = "2026-03-05 00:00:00"
CLIP_END = "2026-03-12 00:00:00"


def clip_time_range(df: DataFrame, start: str, end: str, date: str = "date") -> DataFrame:
    """Keep rows with start <= date <= end (both inclusive); pushed down to the scan."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return df.filter(F.col(date).between(lo, hi))


def clip_time_range_job(spark: SparkSession, base_dir: str) -> DataFrame:
    c = candles(spark, base_dir).select("symbol", "date", "open", "high", "low", "close", "volume")
    return clip_time_range(c, CLIP_START, CLIP_END)


# ---------------------------------------------------------------- indicators


def prev_return(spark, base_dir):
    return indicator_job(spark, base_dir, 1, lambda d, l: ind.add_prev_return(d, l), ["prev_return"])


def prev_change(spark, base_dir):
    return indicator_job(spark, base_dir, 1, lambda d, l: ind.add_prev_change(d, l), ["prev_change"])


SMA_PERIODS = (3, 50, 200, 1440)
EMA_PERIODS = (5, 50, 200, 1440)
MACD_SETTINGS = ((3, 10, 6), (12, 26, 9), (60, 240, 30))
RSI_PERIODS = (5, 7, 14, 50)
STOCH_PERIODS = (5, 14, 50)
MFI_PERIODS = (14, 28, 50)
ATR_PERIODS = (5, 14, 50, 100)
ADX_PERIODS = (14, 50, 100)
ROC_PERIODS = (14, 50, 100)
BB_PERIODS = (10, 20, 50)
MEAN_PERIODS = (10, 50, 200)
CCI_PERIODS = (20, 50, 100)


def sma(spark, base_dir):
    return indicator_job(spark, base_dir, max(SMA_PERIODS) - 1, lambda d, l: ind.add_sma(d, l, SMA_PERIODS),
                         [f"sma_{n}" for n in SMA_PERIODS])


def ema(spark, base_dir):
    return indicator_job(spark, base_dir, 0, lambda d, l: ind.add_ema(d, l, EMA_PERIODS),
                         [f"ema_{n}" for n in EMA_PERIODS], inputs=["close"])


def macd(spark, base_dir):
    cols = [c for f, s, g in MACD_SETTINGS for c in (f"macd_{f}_{s}", f"macd_signal_{f}_{s}_{g}")]
    return indicator_job(spark, base_dir, 0, lambda d, l: ind.add_macd(d, l, MACD_SETTINGS), cols, inputs=["close"])


def rsi(spark, base_dir):
    return indicator_job(spark, base_dir, 1, lambda d, l: ind.add_rsi(d, l, RSI_PERIODS),
                         [f"rsi_{n}" for n in RSI_PERIODS], inputs=["close"])


def stoch_k(spark, base_dir):
    return indicator_job(spark, base_dir, max(STOCH_PERIODS) - 1, lambda d, l: ind.add_stoch_k(d, l, STOCH_PERIODS),
                         [f"stoch_k_{n}" for n in STOCH_PERIODS])


def stoch_d(spark, base_dir):
    return indicator_job(spark, base_dir, max(STOCH_PERIODS) + 1, lambda d, l: ind.add_stoch_d(d, l, STOCH_PERIODS),
                         [f"stoch_d_{n}" for n in STOCH_PERIODS])


def stoch_rsi(spark, base_dir):
    return indicator_job(spark, base_dir, max(STOCH_PERIODS), lambda d, l: ind.add_stoch_rsi(d, l, STOCH_PERIODS),
                         [f"stoch_rsi_{n}" for n in STOCH_PERIODS], inputs=["close"])


def causal_stoch_rsi(spark, base_dir):
    """Stochastic RSI without sight of later candles, for models that score live."""
    return indicator_job(spark, base_dir, ind.halo_causal_stoch_rsi(max(STOCH_PERIODS)),
                         lambda d, l: ind.add_causal_stoch_rsi(d, l, STOCH_PERIODS),
                         [f"stoch_rsi_{n}" for n in STOCH_PERIODS], inputs=["close"])


def mfi(spark, base_dir):
    return indicator_job(spark, base_dir, max(MFI_PERIODS), lambda d, l: ind.add_mfi(d, l, MFI_PERIODS),
                         [f"mfi_{n}" for n in MFI_PERIODS])


def atr(spark, base_dir):
    return indicator_job(spark, base_dir, max(ATR_PERIODS), lambda d, l: ind.add_atr(d, l, ATR_PERIODS),
                         [f"atr_{n}" for n in ATR_PERIODS])


def adx(spark, base_dir):
    return indicator_job(spark, base_dir, max(ADX_PERIODS), lambda d, l: ind.add_adx(d, l, ADX_PERIODS),
                         [f"adx_{n}" for n in ADX_PERIODS])


def rate_of_change(spark, base_dir):
    return indicator_job(spark, base_dir, max(ROC_PERIODS), lambda d, l: ind.add_rate_of_change(d, l, ROC_PERIODS),
                         [f"roc_{n}" for n in ROC_PERIODS], inputs=["close"])


def bollinger(spark, base_dir):
    cols = [f"bb_{p}_{n}" for n in BB_PERIODS for p in ("upper", "middle", "lower", "width")]
    return indicator_job(spark, base_dir, max(BB_PERIODS) - 1, lambda d, l: ind.add_bollinger(d, l, BB_PERIODS),
                         cols, inputs=["close"])


def adl(spark, base_dir):
    return indicator_job(spark, base_dir, 0, lambda d, l: ind.add_adl(d, l), ["adl", "adl_filled"])


def chaikin(spark, base_dir):
    return indicator_job(spark, base_dir, 0, lambda d, l: ind.add_chaikin(d, l), ["chaikin"])


def rolling_mean(spark, base_dir):
    def add(d, l):
        d = ind.add_chaikin(d, l)
        d = ind.add_rolling_means(d, l, "adl", MEAN_PERIODS)
        return ind.add_rolling_means(d, l, "chaikin", MEAN_PERIODS)
    cols = [f"adl_mean_{n}" for n in MEAN_PERIODS] + [f"chaikin_mean_{n}" for n in MEAN_PERIODS]
    return indicator_job(spark, base_dir, max(MEAN_PERIODS) - 1, add, cols)


def psar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parabolic stop-and-reverse with step 0.02 and cap 0.2 of every candle."""
    return parabolic_stop(candles(spark, base_dir), block_rows=block_rows(spark))


def cci(spark, base_dir):
    return indicator_job(spark, base_dir, max(CCI_PERIODS) - 1, lambda d, l: ind.add_cci(d, l, CCI_PERIODS),
                         [f"cci_{n}" for n in CCI_PERIODS], inputs=["high", "low", "close"])


def drop_incomplete(df: DataFrame, cols) -> DataFrame:
    """Keep rows where every chosen column is defined (drops warm-up rows)."""
    return df.na.drop(subset=list(cols))


def drop_incomplete_job(spark, base_dir):
    def add(d, l):
        d = ind.add_sma(d, l, [200])
        d = ind.add_rsi(d, l, [14])
        return ind.add_atr(d, l, [14])
    out = indicator_job(spark, base_dir, 199, add, ["sma_200", "rsi_14", "atr_14"])
    return drop_incomplete(out, ["sma_200", "rsi_14", "atr_14"])


# ---------------------------------------------------------------- labels


def _label_job(spark, base_dir, add, cols):
    df, lay = laid_out(spark, base_dir, 0, 1, ["close"])
    return finish(add(df, lay)).select("symbol", "date", *cols)


def label_next_close(spark, base_dir):
    return _label_job(spark, base_dir, lambda d, l: lab.add_next_close(d, l), ["close", "target"])


def label_next_ratio(spark, base_dir):
    return _label_job(spark, base_dir, lambda d, l: lab.add_next_ratio(d, l), ["target"])


def label_next_bps(spark, base_dir):
    return _label_job(spark, base_dir, lambda d, l: lab.add_next_bps(d, l), ["target"])


def label_direction(spark, base_dir):
    return _label_job(spark, base_dir, lambda d, l: lab.add_direction(d, l), ["target"])


def label_fee_aware(spark, base_dir):
    return _label_job(spark, base_dir, lambda d, l: lab.add_fee_aware(d, l, 5.0), ["target"])


def label_move_flags(spark, base_dir):
    return _label_job(spark, base_dir, lambda d, l: lab.add_move_flags(d, l, 0.001), ["is_big_increase", "is_drawdown"])


def drop_unlabeled(df: DataFrame, target: str = "target") -> DataFrame:
    """Drop rows without a label (the last row of each series)."""
    return df.filter(F.col(target).isNotNull())


def drop_unlabeled_job(spark, base_dir):
    return drop_unlabeled(_label_job(spark, base_dir, lambda d, l: lab.add_next_ratio(d, l), ["close", "target"]))


# ---------------------------------------------------------------- splits


def _positioned(spark, base_dir):
    return with_position(candles(spark, base_dir).select("symbol", "date", kl.DAY))


def time_split_job(spark, base_dir):
    return spl.time_split(_positioned(spark, base_dir)).select("symbol", "date", "split")


def holdout_split_job(spark, base_dir):
    return spl.holdout_split(_positioned(spark, base_dir)).select("symbol", "date", "split")


def walk_forward_folds_job(spark, base_dir):
    return spl.walk_forward_folds(_positioned(spark, base_dir)).select("symbol", "fold", "date", "role")


# ---------------------------------------------------------------- big moves


def big_move_share(spark, base_dir, fees_bps=(1, 8, 10)):
    """Per symbol and fee, the percentage of candles in the first 85% of the series whose next
    close rises above 4 x fee bps (the round-trip fee doubled, kept as the historical cut)."""
    df, lay = laid_out(spark, base_dir, 0, 1, ["close"])
    kept_n = F.col(NROWS) - spl.ceil_fraction(F.col(NROWS), 15, 100)
    nxt = F.when(F.col(POS) + 1 < kept_n, lab.next_close(lay))
    df = df.withColumn("ratio", nxt / F.col("close")).withColumn("_kept", F.col(POS) < kept_n)
    rows = finish(df).filter(F.col("_kept"))
    return summ.big_move_share(rows, fees_bps).select("symbol", "fee_bps", "threshold_bps", "n_rows", "share_pct")


CANDLE_QUERY_COLUMNS = CANDLE_COLUMNS
