"""Declared schemas of every input.  Nothing is inferred at read time."""

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Fixed dimension: one row per written price; re-listed products appear twice.
PRODUCT_PRICES = _schema(("productid", StringType()), ("product_name", StringType()),
                         ("price", DoubleType()), ("updated_at", TimestampType()))

# Daily landing of order headers, partitioned by the yyyyMMdd string order_date.
ORDER_HEADS = _schema(("order_id", StringType()), ("user_name", StringType()),
                      ("client", StringType()), ("order_ts", TimestampType()),
                      ("order_date", StringType()))

# Daily landing of order lines; one row is one unit sold.
ORDER_UNITS = _schema(("order_id", StringType()), ("product_id", StringType()),
                      ("add_to_cart_order", IntegerType()), ("reordered", IntegerType()),
                      ("order_date", StringType()))

# Daily landing of registration log records, partitioned by reg_time (a day).
REG_LOG = _schema(("reg_ts", TimestampType()), ("user_name", StringType()),
                  ("log_level", StringType()), ("channel", StringType()),
                  ("reg_time", StringType()))

# Daily landing of login log records, partitioned by login_date.
LOGIN_LOG = _schema(("login_ts", TimestampType()), ("user_name", StringType()),
                    ("log_level", StringType()), ("action", StringType()),
                    ("client", StringType()), ("login_date", StringType()))

# One message-broker record as delivered: (topic, partition, offset) names it.
FEED = _schema(("key", StringType()), ("value", StringType()), ("topic", StringType()),
               ("partition", IntegerType()), ("offset", LongType()),
               ("timestamp", TimestampType()))

TABLES = {
    "product_prices": PRODUCT_PRICES,
    "order_heads": ORDER_HEADS,
    "order_units": ORDER_UNITS,
    "reg_log": REG_LOG,
    "login_log": LOGIN_LOG,
    "order_feed": FEED,
    "app_feed": FEED,
    "host_feed": FEED,
    "client_feed": FEED,
}

# Topic of each feed.
FEED_TOPICS = {
    "order_feed": ("order_items",),
    "app_feed": ("user_login", "user_register"),
    "host_feed": ("host_metrics",),
    "client_feed": ("order_client", "user_client"),
}
