"""sitelens: daily web and search analytics on Spark.

Turns a nested clickstream export and search-result statistics into a daily
visitor table and a daily page table, publishes a category report over them,
keeps them current with a one-day refresh, and answers the exploratory
questions an analytics team asks of the same data. Everything is built from
DataFrame operations over Parquet.
"""

from sitelens.config import DEFAULT_RULES, SiteRules

__all__ = ["DEFAULT_RULES", "SiteRules"]
