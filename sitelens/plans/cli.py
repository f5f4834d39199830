"""Command entry point: run a rebuild or a one-day refresh and report what
was written.

    python -m sitelens.plans.cli rebuild --source DIR --tables DIR [--first yyyyMMdd] [--last yyyyMMdd]
    python -m sitelens.plans.cli refresh --source DIR --tables DIR [--day yyyy-MM-dd]

Parameters are checked before anything is written: an unknown mode or a day
that does not parse fails at once.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.config import DEFAULT_RULES, SiteRules
from sitelens.plans import tables as tb

MODES = ("rebuild", "refresh")


def validate(mode: str, first_day=None, last_day=None, day=None) -> dict:
    """Parsed parameters, or ValueError before any work starts."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    parsed = {}
    for name, value in (("first_day", first_day), ("last_day", last_day), ("day", day)):
        if value is not None:
            try:
                parsed[name] = tb.as_date(value)
            except ValueError as err:
                raise ValueError(f"{name} {value!r} is not a day") from err
        else:
            parsed[name] = None
    if mode == "refresh" and parsed["day"] is None:
        parsed["day"] = tb.yesterday_utc()
    return parsed


def run(
    spark: SparkSession,
    mode: str,
    source_dir: str,
    tables_root: str,
    first_day=None,
    last_day=None,
    day=None,
    rules: SiteRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the chosen job; return one row per table written with the number
    of days rewritten and the rows those days hold afterwards."""
    p = validate(mode, first_day, last_day, day)
    tables = tb.TableLocations(tables_root)
    if mode == "rebuild":
        tb.full_rebuild(spark, source_dir, tables, p["first_day"], p["last_day"], rules)
        counts = None
    else:
        tb.ensure_tables(spark, tables)
        counts = tb.refresh_day(spark, source_dir, tables, p["day"], rules)
    parts = []
    for name, frame in ((tb.USER_TABLE_NAME, tables.read_users(spark)), (tb.PAGE_TABLE_NAME, tables.read_pages(spark))):
        if counts is not None:
            frame = frame.where(F.col("date_ymd") == F.lit(p["day"])) if counts[name] else frame.limit(0)
        parts.append(frame.agg(
            F.lit(name).alias("table_name"),
            F.count_distinct("date_ymd").alias("days_written"),
            F.count(F.lit(1)).alias("rows_written"),
        ))
    return parts[0].unionByName(parts[1])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sitelens", description=__doc__.splitlines()[0])
    parser.add_argument("mode", help="rebuild or refresh")
    parser.add_argument("--source", required=True, help="folder holding the raw exports")
    parser.add_argument("--tables", required=True, help="folder holding the stored tables")
    parser.add_argument("--first", help="first shard day of a rebuild")
    parser.add_argument("--last", help="last shard day of a rebuild")
    parser.add_argument("--day", help="day to refresh (default: yesterday, UTC)")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while running")
    args = parser.parse_args(argv)
    validate(args.mode, args.first, args.last, args.day)
    spark = (
        SparkSession.builder.appName(f"sitelens-{args.mode}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .getOrCreate()
    )
    summary = run(spark, args.mode, args.source, args.tables, args.first, args.last, args.day)
    for row in summary.collect():
        print(f"{row.table_name}: {row.days_written} days, {row.rows_written} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
