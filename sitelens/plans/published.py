"""The report as a lasting view for SQL clients.

`operators.report` computes the report as a DataFrame, which only its own
session can see. A view in Spark's catalog needs SQL text, so the same report is
stated here over the stored page table. The view holds no data: each query
lists the table's files anew and so shows every refresh.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from sitelens.config import DEFAULT_RULES, SiteRules
from sitelens.plans.tables import TableLocations
from sitelens.sources.schemas import PAGE_TABLE, column_names


def _rate(n: str, d: str, places: int, otherwise: str = "0D") -> str:
    """n / d rounded half up on whole numbers, or `otherwise` if d is not positive."""
    return f"CASE WHEN {d} > 0 THEN (({n}) * {2 * 10**places} + {d}) div (2 * {d}) / {10**places}D ELSE {otherwise} END"


def report_statement(pages: str, k: int) -> str:
    """The report over the table or view `pages`: per day and category the pages
    among the first `k` by sessions or by impressions, then a summary row.

    Ranks are counted by a join of all pages with the few leaders of their
    category, so no task sorts a whole category."""

    def leaders(measure: str) -> str:
        place = f"row_number() OVER (PARTITION BY date_ymd, category ORDER BY {measure} DESC, page_path)"
        return f"SELECT * EXCEPT (place) FROM (SELECT *, {place} AS place FROM {pages}) WHERE place <= {k}"

    def rank(measure: str) -> str:
        return f"count_if(p.{measure} > l.{measure} OR (p.{measure} = l.{measure} AND p.page_path < l.page_path)) + 1"

    return f"""
WITH leaders AS ({leaders("sessions")} UNION {leaders("impressions")}),
ranks AS (
  SELECT l.date_ymd, l.category, l.page_path, {rank("sessions")} AS session_rank, {rank("impressions")} AS impression_rank
  FROM {pages} p JOIN leaders l ON p.date_ymd = l.date_ymd AND p.category = l.category
  GROUP BY l.date_ymd, l.category, l.page_path
),
totals AS (
  SELECT date_ymd, category, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(sessions) AS sessions,
    sum(active_users) AS active_users, sum(new_users) AS new_users, sum(purchase_count) AS purchase_count,
    coalesce(sum(impressions * CAST(round(avg_position * 100) AS bigint)), 0) AS positions,
    coalesce(sum(CAST(round(total_engagement_sec * 1000) AS bigint)), 0) AS engaged_ms
  FROM {pages} GROUP BY date_ymd, category
)
SELECT date_ymd, category, page_path, impressions, clicks, ctr_percent, avg_position, sessions, active_users, new_users,
  avg_engagement_sec, purchase_count, cvr_percent, {_rate("new_users", "active_users", 4)} AS new_user_percent,
  session_rank, impression_rank, 'page_detail' AS data_type
FROM leaders JOIN ranks USING (date_ymd, category, page_path)
UNION ALL
SELECT date_ymd, category, NULL, impressions, clicks, {_rate("clicks", "impressions", 4)},
  {_rate("positions", "(impressions * 100)", 2, "NULL")}, sessions, active_users, new_users,
  {_rate("engaged_ms", "(sessions * 1000)", 2, "NULL")}, purchase_count, {_rate("purchase_count", "sessions", 4)},
  {_rate("new_users", "active_users", 4)}, 0L, 0L, 'category_summary'
FROM totals
ORDER BY date_ymd, category, data_type DESC, session_rank"""


def publish_report(
    spark: SparkSession, tables: TableLocations, view_name: str = "site_report", pages_name: str = "site_pages", rules: SiteRules = DEFAULT_RULES
) -> None:
    """Make the stored page table and the report over it known by name to all
    sessions that share the catalog. Publishing again replaces both views by
    the same ones. The table must hold a day already."""
    spark.sql(f"CREATE OR REPLACE VIEW {pages_name} AS SELECT {', '.join(column_names(PAGE_TABLE))} FROM parquet.`{tables.pages}`")
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {report_statement(pages_name, rules.top_k)}")
