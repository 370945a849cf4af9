"""Recency, frequency and monetary value (RFM) segmentation. Scores range from 1 (best) to 3.

Two scoring methods are supported. *Tertile* scoring splits each measure into equal-sized buckets,
even if that separates tied values. *Quantile* scoring keeps payers with equal recency in the same
bucket, and uses a different rule for the 'Promising' segment.

Both compute two exact cut points per measure with a distributed sort, then score each payer
against those cut points. Ties are broken by ``customer_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    expr,
    get,
    lit,
    percentile_approx,
    unix_date,
)

from tallyworks.functions.arithmetic import to_money, truncated_divide
from tallyworks.functions.columns import first_match, alias_columns
from tallyworks.operators.ranking import CutPoint, find_cut_points, with_rank
from tallyworks.workspace import checkpoint

RFM_MEASURES = ("recency", "frequency", "monetary")

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000


def rfm_metrics(payers: DataFrame, as_of: Column) -> DataFrame:
    """Compute RFM metrics from ``aggregate_by_payer`` output, with recency in days to ``as_of``."""
    return payers.select(
        "customer_id",
        *alias_columns(
            recency=datediff(as_of, "last_tx"),
            frequency="tx_count",
            monetary=to_money("total_revenue"),
        ),
    )


def score_by_thirds(rfm: DataFrame) -> DataFrame:
    """Add tertile scores, equivalent to ``ntile(3)``, and a ``segment`` to the RFM metrics."""
    scored = _with_tertile_scores(
        rfm,
        r_score=col("recency"),
        f_score=-col("frequency"),
        m_score=-_to_cents("monetary"),
    )
    return scored.withColumn("segment", _assign_segment(promising=col("f_score") >= 2))


def score_by_quantiles(rfm: DataFrame) -> DataFrame:
    """Add scores based on the 1/3 and 2/3 quantiles, and a ``segment``, to the RFM metrics."""
    rfm = checkpoint(rfm)
    recency = col("recency")
    frequency = col("frequency")
    monetary = _to_cents("monetary")
    cut_points = find_cut_points(
        rfm,
        {"recency": recency, "frequency": frequency, "monetary": monetary},
        "customer_id",
        lambda count: [
            truncated_divide(count - 1, 3),
            truncated_divide(count * 2 - 2, 3),
        ],
    )
    scores = {
        "r_score": 1
        + _count_true([recency > cut.value for cut in cut_points["recency"]]),
        "f_score": 3 - _count_preceding_cut_points(frequency, cut_points["frequency"]),
        "m_score": 3 - _count_preceding_cut_points(monetary, cut_points["monetary"]),
    }
    return rfm.withColumns(scores).withColumn(
        "segment", _assign_segment(promising=col("f_score") <= 2)
    )


def compute_segment_sizes(scored: DataFrame) -> DataFrame:
    """Count the payers in each non-empty segment, largest first."""
    sizes = scored.groupBy("segment").agg(F.count("*").alias("customers"))
    return sizes.orderBy(desc("customers"), "segment")


def at_risk_save_list(payers: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Rank the payers that tertile scoring marks 'At Risk' by total revenue, highest first."""
    history = payers.select(
        "customer_id",
        "last_tx",
        *alias_columns(frequency="tx_count", monetary=to_money("total_revenue")),
    )
    scored = _with_tertile_scores(
        history, r_score=-unix_date("last_tx"), f_score=-col("frequency")
    )
    at_risk = scored.filter(_is_at_risk()).select(history.columns)
    return (
        with_rank(at_risk, desc("monetary"), "customer_id")
        .join(subscribers, "customer_id", "left")
        .select(
            "customer_id",
            col("rank").alias("priority"),
            "plan",
            "acq_channel",
            "last_tx",
            "frequency",
            "monetary",
        )
    )


def estimate_rfm_quantiles(rfm: DataFrame) -> DataFrame:
    """Estimate each measure's tertile cut points and median in a single pass, without sorting."""
    quantiles = {"lower_cut": 1 / 3, "median": 1 / 2, "upper_cut": 2 / 3}
    probabilities = list(quantiles.values())
    estimates = [
        percentile_approx(to_money(measure), probabilities, SKETCH_ACCURACY).alias(
            measure
        )
        for measure in RFM_MEASURES
    ]
    return (
        rfm.agg(F.count("*").alias("payers"), *estimates)
        .unpivot("payers", list(RFM_MEASURES), "metric", "edges")
        .select(
            "metric",
            "payers",
            *(get("edges", index).alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _with_tertile_scores(payers: DataFrame, **sort_keys: Column) -> DataFrame:
    """Add a score from 1 to 3 per ascending sort key. Remainder rows go to the first tertiles."""
    payers = checkpoint(payers)
    cut_points = find_cut_points(
        payers,
        sort_keys,
        "customer_id",
        lambda count: [
            truncated_divide(count - 1, 3),
            truncated_divide(count * 2 - 1, 3),
        ],
    )
    return payers.withColumns(
        {
            score: 1 + _count_preceding_cut_points(measure, cut_points[score])
            for score, measure in sort_keys.items()
        }
    )


def _count_preceding_cut_points(
    measure: Column, cut_points: Sequence[CutPoint]
) -> Column:
    """Count the cut points that sort before the current row, breaking ties by ``customer_id``."""
    customer_id = col("customer_id")
    return _count_true(
        [
            (measure > value) | ((measure == value) & (customer_id > cut_id))
            for value, cut_id in cut_points
        ]
    )


def _count_true(conditions: Sequence[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), lit(0))


def _to_cents(amount_col: str) -> Column:
    """Convert an amount to integer cents, which sort much faster than a high-precision decimal."""
    return (col(amount_col) * 100).cast("bigint")


def _is_at_risk() -> Column:
    return expr("r_score = 3 AND f_score = 1")


def _assign_segment(promising: Column) -> Column:
    return first_match(
        [
            ("Champions", expr("r_score = 1 AND f_score = 1 AND m_score = 1")),
            ("Promising", expr("r_score = 1") & promising),
            ("At Risk", _is_at_risk()),
            ("Lost", expr("r_score = 3")),
        ],
        otherwise="Loyal",
    )
