"""Cases that once gave a wrong or missing result."""

from pyspark.sql import functions as F

from ohlcspark.operators.features import MULTITIMEFRAME_COLUMNS, drop_warmup
from ohlcspark.plans.forecasts import normalise_pair


def test_pair_names_lose_tabs_and_newlines(spark):
    df = spark.createDataFrame([("\tbtc/usdt \n",)], "pair string")
    assert df.select(normalise_pair()).first()[0] == "BTC_USDT"


def test_renamed_features_can_be_planned(spark):
    wide = spark.range(3).select("id", *[F.when(F.col("id") > 0, 1.0).alias(c) for c in MULTITIMEFRAME_COLUMNS])
    kept = drop_warmup(wide)
    both = kept.join(kept.select("id", *[F.col(c).alias(f"{c}_y") for c in MULTITIMEFRAME_COLUMNS]), "id")
    assert len(both.collect()) == 2
