"""Declared schemas of the raw exports and of the stored tables.

Reading with a declared schema (rather than inferring one) keeps types stable
across shards and lets Parquet prune nested fields that a job does not read.
"""

from __future__ import annotations

from pyspark.sql import types as T

_PARAM_VALUE = T.StructType([
    T.StructField("string_value", T.StringType()),
    T.StructField("int_value", T.LongType()),
    T.StructField("double_value", T.DoubleType()),
])
_PROPERTY_VALUE = T.StructType([
    T.StructField("string_value", T.StringType()),
    T.StructField("int_value", T.LongType()),
    T.StructField("set_timestamp_micros", T.LongType()),
])

WEB_EVENTS = T.StructType([
    T.StructField("event_date", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_params", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", _PARAM_VALUE),
    ]))),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_properties", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", _PROPERTY_VALUE),
    ]))),
    T.StructField("platform", T.StringType()),
    T.StructField("device", T.StructType([
        T.StructField("category", T.StringType()),
        T.StructField("operating_system", T.StringType()),
        T.StructField("browser", T.StringType()),
        T.StructField("language", T.StringType()),
    ])),
    T.StructField("geo", T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
    ])),
    T.StructField("traffic_source", T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("ecommerce", T.StructType([
        T.StructField("transaction_id", T.StringType()),
        T.StructField("purchase_revenue", T.DoubleType()),
        T.StructField("currency", T.StringType()),
    ])),
])

SEARCH_URLS = T.StructType([
    T.StructField("data_date", T.DateType()),
    T.StructField("site_url", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("is_anonymized_query", T.BooleanType()),
    T.StructField("country", T.StringType()),
    T.StructField("search_type", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("sum_position", T.LongType()),
])

SEARCH_SITE = T.StructType([
    T.StructField("data_date", T.DateType()),
    T.StructField("site_url", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("is_anonymized_query", T.BooleanType()),
    T.StructField("country", T.StringType()),
    T.StructField("search_type", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("sum_top_position", T.LongType()),
])

EXPORT_LOG = T.StructType([
    T.StructField("agenda", T.StringType()),
    T.StructField("namespace", T.StringType()),
    T.StructField("data_date", T.DateType()),
    T.StructField("epoch_version", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
])

USER_TABLE = T.StructType([
    T.StructField("date_ymd", T.DateType()),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("new_user_flag", T.LongType()),
    T.StructField("active_user_flag", T.LongType()),
    T.StructField("session_count", T.LongType()),
    T.StructField("total_engagement_sec", T.DoubleType()),
    T.StructField("purchase_count", T.LongType()),
    T.StructField("visited_page_paths", T.ArrayType(T.StringType())),
    T.StructField("entry_page_path", T.StringType()),
])
USER_KEY = ("date_ymd", "user_pseudo_id")

PAGE_TABLE = T.StructType([
    T.StructField("date_ymd", T.DateType()),
    T.StructField("host_name", T.StringType()),
    T.StructField("page_path", T.StringType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("ctr_percent", T.DoubleType()),
    T.StructField("avg_position", T.DoubleType()),
    T.StructField("sessions", T.LongType()),
    T.StructField("active_users", T.LongType()),
    T.StructField("new_users", T.LongType()),
    T.StructField("total_engagement_sec", T.DoubleType()),
    T.StructField("purchase_count", T.LongType()),
    T.StructField("avg_engagement_sec", T.DoubleType()),
    T.StructField("cvr_percent", T.DoubleType()),
    T.StructField("category", T.StringType()),
])
PAGE_KEY = ("date_ymd", "page_path")


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
