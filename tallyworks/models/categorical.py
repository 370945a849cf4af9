"""Regression on categorical features.

Rows with identical features are interchangeable, so models are fitted on weighted *cells*, one per
feature combination. The large table is scanned only once, regardless of the number of iterations.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count_if, expr, lit

from tallyworks.functions.arithmetic import zero_if_null, ratio
from tallyworks.functions.columns import alias_columns
from tallyworks.models.least_squares import ConvergenceError
from tallyworks.workspace import cached

# Shrink coefficients towards 0 as if by this many neutral cases, to regularize rare levels.
PRIOR_CASES = 10
MAX_ITERATIONS = 2000

_MAX_LEVELS = 2**31 - 1


def with_levels(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``levels``, an array of the row's features as 'feature=value' strings."""
    levels = [concat_ws("=", lit(name), col(name).cast("string")) for name in features]
    return df.withColumn("levels", array(*levels))


@dataclass(frozen=True)
class RiskModel:
    """Event probability model. Predicts a constant unless the training data has both classes."""

    features: Sequence[str]
    base_rate: float
    regression: PipelineModel | None = None

    def score(self, df: DataFrame, output_column: str) -> DataFrame:
        if self.regression is None:
            return df.withColumn(output_column, lit(self.base_rate))
        scored = self.regression.transform(with_levels(df, self.features))
        return scored.select(
            *df.columns, vector_to_array(col("probability"))[1].alias(output_column)
        )


def fit_risk_model(train_df: DataFrame, features: Sequence[str]) -> RiskModel:
    """Fit a logistic regression on rows that count ``events`` out of ``cases``.

    Each observed level gets its own coefficient. Levels unseen in training are ignored when scoring.
    """
    counts = train_df.groupBy(*features).agg(
        *alias_columns(events=F.sum("events"), cases=F.sum("cases"))
    )
    with cached(with_levels(counts, features)) as cells:
        events, cases = cells.agg(
            zero_if_null(F.sum("events")), zero_if_null(F.sum("cases"))
        ).first()
        base_rate = (events + 1) / (cases + 2)
        if events in (0, cases):
            return RiskModel(features, base_rate)
        encoder = CountVectorizer(
            inputCol="levels", outputCol="features", vocabSize=_MAX_LEVELS
        )
        encoder = encoder.fit(cells)
        weighted_examples = encoder.transform(cells).selectExpr(
            "features", "stack(2, 1, events, 0, cases - events) AS (label, weight)"
        )
        regression = LogisticRegression(
            weightCol="weight",
            regParam=PRIOR_CASES / cases,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=1e-8,
        ).fit(weighted_examples.filter("weight > 0"))
    if regression.summary.totalIterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"the risk model is still moving after {MAX_ITERATIONS} iterations"
        )
    return RiskModel(features, base_rate, PipelineModel([encoder, regression]))


def evaluate_risk_scores(
    scored: DataFrame, label_column: str, probability_column: str
) -> DataFrame:
    """Return one row of evaluation metrics over the rows with a non-null label.

    ``auc`` is the probability that a positive row scores above a negative one, with ties counting half.
    Scores are rounded to five decimals for ranking, which bounds the rows in the cumulative window.
    """
    label = col(label_column)
    probability = col(probability_column)
    score_bins = (
        scored.filter(label.isNotNull())
        .groupBy(F.round(probability, 5).alias("score"))
        .agg(
            *alias_columns(
                events=count_if(label),
                others=count_if(~label),
                expected=F.sum(probability),
                squared_error=F.sum((probability - label.cast("int")) ** 2),
            )
        )
        .withColumn(
            "beaten", F.sum("others").over(Window.orderBy("score")) - col("others") / 2
        )
    )
    positives = F.sum("events")
    negatives = F.sum("others")
    return score_bins.agg(
        *alias_columns(
            tested_rows=zero_if_null(positives + negatives),
            observed_rate=ratio(positives, positives + negatives),
            mean_probability=ratio(F.sum("expected"), positives + negatives),
            auc=ratio(ratio(expr("sum(events * beaten)"), positives), negatives),
            brier_score=ratio(F.sum("squared_error"), positives + negatives),
        )
    )
