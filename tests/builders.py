"""Small event and search rows built by the tests. All values are made up for
the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from sitelens.sources import schemas

BASE_US = 1_767_225_600_000_000  # 2026-01-01T00:00:00Z


def param(key, string=None, integer=None, double=None):
    return {"key": key, "value": {"string_value": string, "int_value": integer, "double_value": double}}


def event(
    event_date="20260105",
    user="u1",
    name="page_view",
    location=None,
    ms=None,
    ts=None,
    session=None,
    params=(),
    user_id=None,
    props=None,
    medium="organic",
    source="google",
    campaign=None,
    device="mobile",
    country="JP",
    transaction=None,
    revenue=None,
):
    bag = []
    if location is not None:
        bag.append(param("page_location", string=location))
    if ms is not None:
        bag.append(param("engagement_time_msec", integer=ms))
    if session is not None:
        bag.append(param("ga_session_id", integer=session))
    bag.extend(params)
    if ts is None:
        day = dt.datetime.strptime(event_date, "%Y%m%d").replace(tzinfo=dt.timezone.utc)
        ts = int((day - dt.timedelta(hours=9)).timestamp() * 1_000_000) + 3_600_000_000
    return {
        "event_date": event_date,
        "event_timestamp": ts,
        "event_name": name,
        "event_params": bag,
        "user_pseudo_id": user,
        "user_id": user_id,
        "user_properties": props,
        "platform": "WEB",
        "device": {"category": device, "operating_system": None, "browser": None, "language": None},
        "geo": {"country": country, "region": None},
        "traffic_source": {"source": source, "medium": medium, "name": campaign},
        "ecommerce": None if transaction is None and revenue is None else {
            "transaction_id": transaction, "purchase_revenue": revenue, "currency": "JPY"},
    }


def search_row(day, url, impressions, clicks, sum_position, query="q", anonymized=False,
               country="jpn", search_type="WEB", device="MOBILE"):
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return {
        "data_date": day, "site_url": "sc-domain:site.example", "url": url, "query": query,
        "is_anonymized_query": anonymized, "country": country, "search_type": search_type,
        "device": device, "impressions": impressions, "clicks": clicks, "sum_position": sum_position,
    }


def events_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.WEB_EVENTS)


def search_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.SEARCH_URLS)


def write_sources(spark: SparkSession, folder: str, events=(), search=(), site=(), export_log=()) -> str:
    """Write the given rows as a source directory of Parquet exports."""
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(list(events), schemas.WEB_EVENTS).coalesce(1).write.parquet(f"{folder}/web_events.parquet")
    spark.createDataFrame(list(search), schemas.SEARCH_URLS).coalesce(1).write.parquet(f"{folder}/search_urls.parquet")
    spark.createDataFrame(list(site), schemas.SEARCH_SITE).coalesce(1).write.parquet(f"{folder}/search_site.parquet")
    spark.createDataFrame(list(export_log), schemas.EXPORT_LOG).coalesce(1).write.parquet(f"{folder}/export_log.parquet")
    return folder
