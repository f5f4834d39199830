"""Page categories whose rules change over time."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions.dates import month_start

OTHER = "other"
FIGURES = {"impressions": "impressions", "clicks": "clicks", "sessions": "sessions", "purchase_count": "purchases"}


@dataclass(frozen=True)
class CategoryRule:
    """Pages whose path starts with `prefix` are in `category` on the days from
    `first` to `last`, both included; an end that is None is open."""

    prefix: str
    category: str
    first: dt.date | None = None
    last: dt.date | None = None

    def overlaps(self, other: CategoryRule) -> bool:
        return (self.first or dt.date.min) <= (other.last or dt.date.max) and (other.first or dt.date.min) <= (self.last or dt.date.max)


DEFAULT_DATED_RULES = (
    CategoryRule("/category/east/", "east"),
    CategoryRule("/category/eastern/", "east", first=dt.date(2026, 2, 15)),
    CategoryRule("/category/west/", "west", last=dt.date(2026, 2, 14)),
    CategoryRule("/category/west/", "southwest", first=dt.date(2026, 2, 15)),
    CategoryRule("/category/north/", "north"),
    CategoryRule("/article/", "guide", first=dt.date(2026, 2, 1)),
    CategoryRule("/article/winter-stays/", "season", last=dt.date(2026, 2, 28)),
)


def check_rules(rules: tuple[CategoryRule, ...]) -> None:
    """Fail if a rule has no day, or two rules for one prefix share a day."""
    for i, rule in enumerate(rules):
        if rule.first and rule.last and rule.first > rule.last:
            raise ValueError(f"the rule for {rule.prefix} ends before it starts")
        for other in rules[:i]:
            if rule.prefix == other.prefix and rule.overlaps(other):
                raise ValueError(f"two rules for {rule.prefix} hold on the same day")


def category_on(path: Column, day: Column, rules: tuple[CategoryRule, ...]) -> Column:
    """Category of a page by the longest matching prefix among the rules valid on a day."""
    chosen = F.lit(OTHER)
    for rule in sorted(rules, key=lambda r: len(r.prefix)):  # the last one applied wins
        valid = path.startswith(rule.prefix)
        if rule.first:
            valid = valid & (day >= F.lit(rule.first))
        if rule.last:
            valid = valid & (day <= F.lit(rule.last))
        chosen = F.when(valid, rule.category).otherwise(chosen)
    return chosen


def dated_category_report(pages: DataFrame, rules: tuple[CategoryRule, ...] = DEFAULT_DATED_RULES) -> DataFrame:
    """Monthly sums per category of the page table: by the rules valid on each row's day
    (`_then`) and by those valid on the latest day (`_now`)."""
    check_rules(rules)
    path, day, today = F.col("page_path"), F.col("date_ymd"), F.lit(pages.agg(F.max("date_ymd")).first()[0])
    sums = pages.groupBy(
        month_start(day).alias("month_start"), category_on(path, day, rules).alias("then"), category_on(path, today, rules).alias("now")
    ).agg(*[F.sum(column).alias(name) for column, name in FIGURES.items()])
    ways = sums.select("month_start", *FIGURES.values(), F.explode(F.create_map(F.lit("then"), "then", F.lit("now"), "now")).alias("way", "category"))
    columns = [F.coalesce(F.sum(F.when(F.col("way") == way, F.col(name))), F.lit(0)).alias(f"{name}_{way}") for way in ("then", "now") for name in FIGURES.values()]
    return ways.groupBy("month_start", "category").agg(*columns)
