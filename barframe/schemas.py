"""Declared schemas of every stored and landed table.

Reading with a declared schema keeps types stable whatever the files hold and
avoids schema inference at scale.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRICE_VALUE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
PRICE_KEY = ["symbol", "trade_date"]

QUOTE_FEED = _schema(
    ("batch_id", LongType()),
    ("seq", LongType()),
    ("list_id", LongType()),
    ("fetched_at", TimestampNTZType()),
    ("symbol", StringType()),
    ("quote_ts", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", DoubleType()),
)

STOCK_PRICES = _schema(
    ("trade_date", DateType()),
    ("symbol", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
    ("load_ts", TimestampNTZType()),
)

STOCK_SNAPSHOT = StructType(
    STOCK_PRICES.fields
    + [
        StructField("scd_id", StringType(), True),
        StructField("updated_at", TimestampNTZType(), True),
        StructField("valid_from", TimestampNTZType(), True),
        StructField("valid_to", TimestampNTZType(), True),
    ]
)

FORECASTS = _schema(
    ("symbol", StringType()),
    ("ts", DateType()),
    ("predicted_close", DoubleType()),
    ("model_name", StringType()),
    ("trained_at", TimestampNTZType()),
    ("horizon_d", IntegerType()),
    ("load_ts", TimestampNTZType()),
)

SYMBOL_LISTS = _schema(
    ("list_id", LongType()),
    ("list_name", StringType()),
    ("list_kind", StringType()),
    ("raw_value", StringType()),
    ("set_at", TimestampNTZType()),
)

INDICATORS = _schema(
    ("trade_date", DateType()),
    ("symbol", StringType()),
    ("close", DoubleType()),
    ("ma_20", DoubleType()),
    ("price_momentum", DoubleType()),
    ("rsi_14", DoubleType()),
    ("load_ts", TimestampNTZType()),
)

PRICES_WITH_FORECAST = _schema(
    ("symbol", StringType()),
    ("ts", DateType()),
    ("close", DoubleType()),
    ("source", StringType()),
    ("model_name", StringType()),
    ("load_ts", TimestampNTZType()),
)

TABLES = {
    "quote_feed": QUOTE_FEED,
    "stock_prices": STOCK_PRICES,
    "stock_snapshot": STOCK_SNAPSHOT,
    "forecasts": FORECASTS,
    "symbol_lists": SYMBOL_LISTS,
}
