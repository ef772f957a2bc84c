"""Declared schemas of the raw tables and a checked reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS = T.TimestampNTZType()

KLINE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("open_time", TS),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("close_time", TS),
        T.StructField("quote_volume", T.DoubleType()),
        T.StructField("trade_count", T.LongType()),
        T.StructField("taker_buy_volume", T.DoubleType()),
        T.StructField("fetched_at", TS),
    ]
)

TRADE_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("quote_qty", T.DoubleType()),
        T.StructField("ts", TS),
        T.StructField("is_buyer_maker", T.BooleanType()),
        T.StructField("received_at", TS),
    ]
)

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("pair", T.StringType()),
        T.StructField("open_time", TS),
        T.StructField("value", T.DoubleType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("made_at", TS),
    ]
)

# The columns of the clean candle table, in order.
CANDLE_COLUMNS = [
    "symbol", "date", "open", "high", "low", "close", "volume",
    "quote_volume", "trade_count", "taker_buy_volume",
]


class SchemaMismatch(ValueError):
    """Raised when a source lacks a declared column or holds it in an incompatible type."""


def check_schema(df: DataFrame, schema: T.StructType, name: str = "input") -> DataFrame:
    """Select the declared columns, casting where the stored type is compatible.

    A missing column, or a type that cannot be cast safely (for example a string where a
    double is declared), raises :class:`SchemaMismatch` before any data is read.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{name}: missing column {field.name!r}")
        src = have[field.name]
        if src != field.dataType:
            numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
            times = (T.TimestampType, T.TimestampNTZType, T.DateType)
            ok = (isinstance(src, numeric) and isinstance(field.dataType, numeric)) or (
                isinstance(src, times) and isinstance(field.dataType, times)
            )
            if not ok:
                raise SchemaMismatch(f"{name}: column {field.name!r} is {src.simpleString()}, "
                                     f"expected {field.dataType.simpleString()}")
        cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None, name: str | None = None) -> DataFrame:
    """Read a Parquet table, checking it against a declared schema when one is given."""
    df = spark.read.parquet(path)
    if schema is not None:
        df = check_schema(df, schema, name or path)
    return df


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"
