"""Classify deals as buyer- or seller-initiated to impute missing directions.

The tick rule classifies a deal as a sell if the latest price change was downward. The model
estimates the rule's accuracy for each combination of features: whether the deal changed the price,
the next deal's price move, and the time gaps to both adjacent deals. It is a lookup table of at
most 96 smoothed frequencies, trained in one aggregation. Features are derived from prices and
timestamps only, never from directions.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickbars.functions import moments
from tickbars.operators.series import sample_segment_bounds, with_segments
from tickbars.operators.ticks import TICK_ORDER, valid_ticks
from tickbars.sources.scratch import materialize, create_scratch_folder
from tickbars.sources.tables import load

TEST_START_DATE = 20191216
FEATURE_COLUMNS = ["has_moved", "next_move", "pause_before", "pause_after"]

# Bucket boundaries for the time gap between deals: none, within a burst, short, or long.
PAUSE_LIMITS_MS = (0, 2_000, 60_000)

# Tick rule accuracy assumed for unseen feature combinations, and its pseudocount in deals.
PRIOR_ACCURACY = 0.6
PRIOR_WEIGHT = 20

_log = logging.getLogger(__name__)


def build_deal_features(ticks: DataFrame) -> DataFrame:
    """Return one row per deal with its features, ``label`` and tick ``rule`` (1 buy, -1 sell).

    The label is null unless the deal's rows report exactly one side. Features are computed per
    segment and symbol, then nulls at segment boundaries are filled from the surrounding segments.
    """
    label = (
        "nullif(max(int(direction <=> 'B')) - max(int(direction <=> 'S')), 0) AS label"
    )
    deals = ticks.groupBy("symbol", *TICK_ORDER).agg(F.expr(label))
    segment_window = Window.partitionBy("segment", "symbol").orderBy(*TICK_ORDER)
    segment_features = materialize(
        with_segments(deals, sample_segment_bounds(ticks, TICK_ORDER))
        .withColumn("ms", moments.epoch_ms())
        .withColumns(_lag_lead_features(segment_window))
        .withColumn("rule", _forward_fill(F.expr("nullif(step, 0)"), segment_window))
    )

    def bucketize_gap(column: str) -> str:
        return " + ".join(
            f"int(coalesce({column} > {limit}, true))" for limit in PAUSE_LIMITS_MS
        )

    columns_to_fill = ("step", "next_step", "ms_before", "ms_after", "rule")
    return (
        segment_features.join(
            materialize(_compute_segment_boundaries(segment_features)),
            ["segment", "symbol"],
        )
        .withColumns(
            {name: F.coalesce(name, f"across.{name}") for name in columns_to_fill}
        )
        .selectExpr(
            *deals.columns,
            "rule",
            "coalesce(step, 0) != 0 AS has_moved",
            "coalesce(next_step, 0) * rule AS next_move",
            f"{bucketize_gap('ms_before')} AS pause_before",
            f"{bucketize_gap('ms_after')} AS pause_after",
        )
    )


def train_side_model(deals: DataFrame, model_path: str) -> None:
    """Save the tick rule's smoothed accuracy on labelled deals for each feature combination."""
    smoothed_hits = f"count_if(label = rule) + {PRIOR_WEIGHT * PRIOR_ACCURACY}D"
    accuracy = F.expr(f"({smoothed_hits}) / (count(label) + {PRIOR_WEIGHT}) AS trust")
    deals.groupBy(*FEATURE_COLUMNS).agg(
        accuracy, F.expr("count(label) AS n_deals")
    ).write.parquet(model_path)


def score_sides(deals: DataFrame, model_path: str) -> DataFrame:
    """Add ``p_buy`` and the predicted ``side`` to deals that have the feature columns."""
    model = deals.sparkSession.read.parquet(model_path).select(
        *FEATURE_COLUMNS, "trust"
    )
    return (
        deals.join(model, FEATURE_COLUMNS, "left")
        .fillna(PRIOR_ACCURACY, ["trust"])
        .selectExpr("*", "IF(rule > 0, trust, 1 - trust) AS p_buy")
        .selectExpr("*", "IF(p_buy >= 0.5, 'B', 'S') AS side")
    )


def evaluate_side_model(scored: DataFrame) -> DataFrame:
    """Return one row with model accuracy, tick rule accuracy and model MSE on labelled deals."""
    return scored.dropna(subset="label").selectExpr(
        "count(*) AS n_labelled",
        "avg(int((side = 'B') = (label > 0))) AS model_accuracy",
        "avg(int(rule = label)) AS rule_accuracy",
        "avg(pow(p_buy - int(label > 0), 2)) AS mean_squared_error",
    )


def run_side_classifier(
    ticks: DataFrame, test_start_date: int, output_path: str
) -> DataFrame:
    """Train on deals before ``test_start_date`` and score those on or after it.

    Saves the model to ``<output_path>/model`` and its metrics to ``<output_path>/accuracy``.
    """
    deals = build_deal_features(ticks)
    train_side_model(
        deals.filter(moments.in_date_range(None, test_start_date)),
        f"{output_path}/model",
    )
    scored = score_sides(
        deals.filter(moments.in_date_range(test_start_date, None)),
        f"{output_path}/model",
    )
    evaluate_side_model(scored).write.json(f"{output_path}/accuracy")
    _log.info(
        "Trade sides: %s",
        ticks.sparkSession.read.text(f"{output_path}/accuracy").first()[0],
    )
    return scored.select("symbol", *TICK_ORDER, "p_buy", "side")


def trade_side_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each deal in the test period was buyer-initiated."""
    ticks = valid_ticks(load(spark, data_dir, "ticks"))
    return run_side_classifier(ticks, TEST_START_DATE, create_scratch_folder(spark))


def _lag_lead_features(
    window: WindowSpec, first_prefix: str = "", last_prefix: str = ""
) -> dict[str, Column]:
    """Return the price change signs and time gaps relative to the previous and next rows.

    If a row aggregates several deals, ``first_prefix`` and ``last_prefix`` select the columns of
    its first and last deal.
    """

    def lag_diff(name: str) -> Column:
        return F.col(first_prefix + name) - F.lag(last_prefix + name).over(window)

    def lead_diff(name: str) -> Column:
        return F.lead(first_prefix + name).over(window) - F.col(last_prefix + name)

    return {
        "step": F.signum(lag_diff("price")).cast("int"),
        "next_step": F.signum(lead_diff("price")).cast("int"),
        "ms_before": lag_diff("ms"),
        "ms_after": lead_diff("ms"),
    }


def _forward_fill(value: Column, window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def _compute_segment_boundaries(segment_features: DataFrame) -> DataFrame:
    """Compute each segment's cross-boundary lag/lead features and initial tick rule value."""
    endpoints = (
        segment_features.filter("step IS NULL OR next_step IS NULL")
        .groupBy("segment", "symbol")
        .agg(
            F.expr("max(struct(ms, price)) FILTER (WHERE step IS NULL) AS first"),
            F.expr(
                "max(struct(ms, price, rule)) FILTER (WHERE next_step IS NULL) AS last"
            ),
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy("segment")
    boundary_features = _lag_lead_features(symbol_window, "first.", "last.")
    initial_rule = F.coalesce(
        F.expr("nullif(step, 0)"), F.lag("last.rule").over(symbol_window)
    )
    return (
        endpoints.withColumns(boundary_features)
        .withColumn("entering", initial_rule)
        .withColumn(
            "rule",
            F.coalesce(_forward_fill(F.col("entering"), symbol_window), F.lit(1)),
        )
        .select(
            "segment", "symbol", F.struct(*boundary_features, "rule").alias("across")
        )
    )
