"""Predict from price histories which models will have a price cut in the next quarter."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    exp,
    explode,
    lit,
    log,
    log1p,
    min_by,
    sequence,
    sqrt,
    when,
)

from valuerank.functions.numbers import weighted_sum
from valuerank.plans.metrics import COST, is_paid_model
from valuerank.plans.prices import price_moves
from valuerank.scratch import materialize
from valuerank.sources.tables import Tables, read_tables

FORECAST_START = date(2025, 7, 1)

# Lookback window for counting benchmark scores, a proxy for current interest in a model.
_RECENT_DAYS = 180

# Round coefficients to this many decimal places so results do not depend on distributed summation order.
_COEFFICIENT_PLACES = 4


def predict_price_cuts(
    tables: Tables, start: date = FORECAST_START, training_quarters: int = 4
) -> DataFrame:
    """Return the three-month price cut probability and actual outcome for each model priced before ``start``.

    A logistic regression is trained on the quarters that ended by ``start``, using features as of each quarter's
    first day and a cut during the quarter as the label. Data dated ``start`` or later never affects a probability.
    """
    examples = materialize(price_cut_examples(tables, start, training_quarters))
    probability = _fit(examples.filter(col("quarters_back") > 0)).alias(
        "cut_probability"
    )
    return examples.filter(col("quarters_back") == 0).select(
        "model_id", probability, "was_cut"
    )


def price_cut_examples(tables: Tables, start: date, quarters: int) -> DataFrame:
    """Build examples for the quarter from ``start`` and the preceding ``quarters``. Older scores are not read."""
    lookback_start = date_sub(add_months(lit(start), -3 * quarters), _RECENT_DAYS)
    recent_df = tables.benchmarks.filter(
        (col("recorded_date") >= lookback_start) & (col("recorded_date") < start)
    )
    prices = _explode_by_quarter(
        price_moves(tables.pricing), "effective_date", start, quarters
    )
    scores = _explode_by_quarter(recent_df, "recorded_date", start, quarters)
    return _build_examples(prices, scores).join(tables.models, "model_id", "left_semi")


def _explode_by_quarter(
    df: DataFrame, date_col: str, start: date, quarters: int
) -> DataFrame:
    """Repeat each row per quarter, adding ``days_ago`` (null unless it predates the quarter) and ``in_quarter``."""
    months_back = 3 * col("quarters_back")
    quarter_start = add_months(lit(start), -months_back)
    next_start = add_months(lit(start), 3 - months_back)
    return df.withColumn(
        "quarters_back", explode(sequence(lit(0), lit(quarters)))
    ).withColumns(
        {
            "days_ago": when(
                col(date_col) < quarter_start, datediff(quarter_start, date_col)
            ),
            "in_quarter": (col(date_col) >= quarter_start)
            & (col(date_col) < next_start),
        }
    )


def _build_examples(prices: DataFrame, scores: DataFrame) -> DataFrame:
    """Aggregate prior history and the ``was_cut`` label per model and quarter, for models priced before the quarter."""
    key_cols = ["model_id", "quarters_back"]
    is_cut = col("direction") < 0
    histories = prices.groupBy(*key_cols).agg(
        count("days_ago").alias("listings"),
        count(when(is_cut, col("days_ago"))).alias("cuts"),
        F.max("days_ago").alias("days_listed"),
        F.min("days_ago").alias("days_unchanged"),
        min_by(COST, "days_ago").alias(COST),
        (count_if(is_cut & col("in_quarter")) > 0).alias("was_cut"),
    )
    score_counts = (
        scores.filter(col("days_ago") <= _RECENT_DAYS)
        .groupBy(*key_cols)
        .agg(count("*").alias("scores"))
    )
    return (
        histories.filter(col("listings") > 0)
        .join(score_counts, key_cols, "left")
        .fillna({"scores": 0})
    )


def _features() -> list[Column]:
    return [
        log("listings"),
        log1p("cuts"),
        log1p("scores"),
        log("days_listed"),
        sqrt(col("days_listed") / 365),
        sqrt(col("days_unchanged") / 365),
        log1p(COST),
        is_paid_model().cast("double"),
    ]


def _fit(examples: DataFrame) -> Column:
    """Fit the cut probability as a column expression. Fall back to a smoothed base rate if either class is absent."""
    num_cuts, num_examples = examples.agg(count_if("was_cut"), count("*")).first()
    if num_cuts in (0, num_examples):
        return lit((num_cuts + 1) / (num_examples + 2))
    training_df = examples.select(
        array_to_vector(array(*_features())).alias("features"),
        col("was_cut").cast("double").alias("label"),
    )
    lr_model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(training_df)
    coefficients = lr_model.coefficients.toArray().round(_COEFFICIENT_PLACES)
    return 1 / (
        1
        + exp(
            -weighted_sum(_features(), coefficients)
            - round(lr_model.intercept, _COEFFICIENT_PLACES)
        )
    )


def price_cut_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's price cut probability and actual outcome for Q3 2025."""
    return predict_price_cuts(read_tables(spark, data_dir))
