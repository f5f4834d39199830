"""Fitted models: expected click-through rate by result position, and
purchase propensity of sessions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.config import DEFAULT_RULES, SiteRules
from sitelens.functions.dates import month_start
from sitelens.functions.rates import plain_ratio
from sitelens.operators.pages import site_search_rows
from sitelens.operators.sessions import SESSION_KEY, session_rows
from sitelens.sources.store import materialize

CTR_MODEL_SCHEMA = (
    "search_type string, position bigint, impressions bigint, clicks bigint, "
    "observed_ctr double, fitted_ctr double, expected_clicks double"
)


def make_position_fitter():
    """A per-group function fitting a non-increasing click-through rate.

    It is built as a closure so it travels to the Python workers by value,
    with nothing to import there beyond numpy and pandas.
    """

    def non_increasing_fit(y, w):
        # Weighted least squares under "never rising": pool adjacent
        # violators, merging neighbours while a later mean exceeds an earlier.
        means, weights, sizes = [], [], []
        for value, weight in zip(y, w):
            means.append(float(value))
            weights.append(float(weight))
            sizes.append(1)
            while len(means) > 1 and means[-2] < means[-1]:
                total = weights[-2] + weights[-1]
                merged = (means[-2] * weights[-2] + means[-1] * weights[-1]) / total
                size = sizes[-2] + sizes[-1]
                del means[-1], weights[-1], sizes[-1]
                means[-1], weights[-1], sizes[-1] = merged, total, size
        return np.repeat(np.array(means, dtype=float), np.array(sizes, dtype=int))

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position")
        imp = pdf["impressions"].to_numpy(dtype=float)
        clk = pdf["clicks"].to_numpy(dtype=float)
        observed = clk / imp
        fitted = non_increasing_fit(observed, imp)
        return pd.DataFrame({
            "search_type": pdf["search_type"].to_numpy(),
            "position": pdf["position"].to_numpy(),
            "impressions": pdf["impressions"].to_numpy(),
            "clicks": pdf["clicks"].to_numpy(),
            "observed_ctr": observed,
            "fitted_ctr": fitted,
            "expected_clicks": fitted * imp,
        })

    fit_group.non_increasing_fit = non_increasing_fit
    return fit_group


def ctr_position_model(ctr_by_position: DataFrame) -> DataFrame:
    """Per search type, the non-increasing click-through rate by position
    closest (impression-weighted least squares) to the observed rates.

    The training rows are first summed per search type and position by
    Spark, so each fitted group holds one row per distinct position.
    """
    train = ctr_by_position.groupBy("search_type", "position").agg(
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
    )
    return train.groupBy("search_type").applyInPandas(make_position_fitter(), CTR_MODEL_SCHEMA)


# Early behaviour of a session: events in its first minutes, before any
# purchase, counted by kind.
EARLY_WINDOW_US = 5 * 60 * 1_000_000
EARLY_EVENTS = (
    "page_view", "scroll", "click", "view_item", "hotel_page_view",
    "experience_impression", "user_engagement", "open_booking_site", "file_download",
)


def session_features(events: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """One row per recorded session with its early-behaviour counts, traffic
    source, device and whether it ended in a purchase."""
    rows = session_rows(events, rules)
    ts, name = F.col("event_timestamp"), F.col("event_name")
    # Times per day and origin first: plain numbers, so raw events are not sorted.
    origins = rows.groupBy(
        *SESSION_KEY,
        F.coalesce(F.col("traffic_source.medium"), F.lit("(none)")).alias("medium"),
        F.coalesce(F.col("traffic_source.source"), F.lit("(none)")).alias("source"),
        F.coalesce(F.col("device.category"), F.lit("(none)")).alias("device"),
        F.col("event_date").alias("d"),
    ).agg(F.min(ts).alias("ts"), F.min(F.when(name == "purchase", ts)).alias("purchase_at"))
    per = origins.groupBy(*SESSION_KEY).agg(
        F.min("ts").alias("start_us"),
        F.min("purchase_at").alias("purchase_at"),
        F.min(F.struct("ts", "medium", "source", "device", "d")).alias("first"),
    )
    early = rows.join(per.select(*SESSION_KEY, "start_us", "purchase_at"), SESSION_KEY).where(
        (ts < F.col("start_us") + EARLY_WINDOW_US)
        & (F.col("purchase_at").isNull() | (ts < F.col("purchase_at")))
    )
    counts = early.groupBy(*SESSION_KEY).agg(
        *[F.count_if(name == e).cast("double").alias(f"n_{e}") for e in EARLY_EVENTS],
        F.count(F.lit(1)).cast("double").alias("n_early"),
    )
    j = per.join(counts, SESSION_KEY, "left").fillna(0.0, [c for c in counts.columns if c not in SESSION_KEY])
    return j.select(
        *SESSION_KEY,
        F.col("first.d").alias("first_date"),
        F.col("first.medium").alias("medium"),
        F.col("first.source").alias("source"),
        F.col("first.device").alias("device"),
        *[f"n_{e}" for e in EARLY_EVENTS], "n_early",
        F.col("purchase_at").isNotNull().cast("double").alias("purchased"),
    )


def purchase_propensity(
    events: DataFrame,
    rules: SiteRules = DEFAULT_RULES,
    holdout_fraction: float = 0.2,
    seed: int = 7,
) -> DataFrame:
    """Score each recorded session's chance of ending in a purchase.

    A logistic regression (Spark ML, trained on the executors) learns from
    early-behaviour counts (log-scaled), traffic medium and source, and device
    category. These are hashed into a vector of fixed length, so no list of
    sources is gathered. Sessions are split by a hash of their key into training and
    held-out sets; every session is scored, and `held_out` marks those the
    model never saw, so accuracy can be measured on them.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher, VectorAssembler

    feats = materialize(session_features(events, rules))  # read by every iteration of the fit
    count_cols = [f"n_{e}" for e in EARLY_EVENTS] + ["n_early"]
    logged = feats.withColumns({f"log_{c}": F.log1p(c) for c in count_cols})
    bucket = F.pmod(F.xxhash64(*SESSION_KEY), F.lit(1000))
    data = logged.withColumn("held_out", bucket < int(holdout_fraction * 1000))
    hasher = FeatureHasher(inputCols=["medium", "source", "device"], outputCol="origin", numFeatures=1024)
    assembler = VectorAssembler(inputCols=[f"log_{c}" for c in count_cols] + ["origin"], outputCol="features")
    lr = LogisticRegression(labelCol="purchased", featuresCol="features", regParam=0.01, maxIter=50)
    model = Pipeline(stages=[hasher, assembler, lr]).fit(data.where(~F.col("held_out")))
    scored = model.transform(data)
    from pyspark.ml.functions import vector_to_array

    return scored.select(
        *SESSION_KEY, "first_date", "medium", "source", "device", "n_early",
        F.col("purchased").cast("boolean").alias("purchased"),
        vector_to_array("probability")[1].alias("propensity"),
        "held_out",
    )


def expected_page_clicks(search: DataFrame, model: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Per site page and month, impressions, clicks and the clicks the fitted
    position model expects for the impressions at their positions and search
    types.

    Rows are summed per page, month, search type and position before the
    model joins them, so its few, very full keys meet far fewer rows. The model
    has one row per search type and position; adaptive execution broadcasts
    it after measuring it.
    """
    imp = F.col("impressions")
    rows = site_search_rows(search, rules).where(imp > 0).select(
        month_start(F.col("data_date")).alias("month_start"), "page_path", "search_type",
        ((F.col("sum_position") - F.pmod(F.col("sum_position"), imp)) / imp + 1).cast("long").alias("position"),
        "impressions", "clicks",
    )
    sums = rows.groupBy("month_start", "page_path", "search_type", "position").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")
    )
    fitted = model.select("search_type", "position", "fitted_ctr")
    return sums.join(fitted, ["search_type", "position"], "left").groupBy("month_start", "page_path").agg(
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum(F.col("fitted_ctr") * imp).alias("expected_clicks"),
    )


def page_ctr_gap(search: DataFrame, model: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Per site page and month, clicks beside the clicks the fitted position
    model expects: pages far below expectation have titles or snippets that
    under-perform their rank."""
    return expected_page_clicks(search, model, rules).withColumns({
        "click_gap": F.col("clicks") - F.col("expected_clicks"),
        "click_ratio": plain_ratio(F.col("clicks"), F.col("expected_clicks")),
    })


def click_change_drivers(search: DataFrame, model: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Per site page and month, how clicks came from the month before: first
    those at the new number of impressions, then those at the new positions,
    last the real ones. The steps are the effects of demand, of rank and of the
    snippet. A page without rows in one of the two months has 0 there, and a
    step from 0 is NULL."""
    months = materialize(expected_page_clicks(search, model, rules))
    first, last = months.agg(F.min("month_start"), F.max("month_start")).first()
    # Each month's figures count for itself and, as earlier ones, for the next.
    figures = ("impressions", "clicks", "expected_clicks")
    now = months.select("month_start", "page_path", *figures, *[F.lit(None).alias(f"prev_{c}") for c in figures])
    before = months.select(
        F.add_months("month_start", 1).alias("month_start"), "page_path",
        *[F.lit(None).alias(c) for c in figures], *[F.col(c).alias(f"prev_{c}") for c in figures],
    )
    both = now.unionByName(before).groupBy("month_start", "page_path").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in [*figures, *[f"prev_{c}" for c in figures]]]
    )
    inside = both.where((F.col("month_start") > F.lit(first)) & (F.col("month_start") <= F.lit(last)))
    previous = F.col("prev_clicks")
    return inside.select(
        "month_start", "page_path", previous.cast("long").alias("prev_clicks"),
        (previous * plain_ratio(F.col("impressions"), F.col("prev_impressions"))).alias("clicks_at_new_demand"),
        (previous * plain_ratio(F.col("expected_clicks"), F.col("prev_expected_clicks"))).alias("clicks_at_new_rank"),
        F.col("clicks").cast("long").alias("clicks"),
    )
