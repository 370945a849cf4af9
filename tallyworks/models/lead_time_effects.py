"""Estimate the effects of warehouse, carrier and product line on lead time.

Simple group means are confounded: a carrier looks slow if it mostly serves slow warehouses.

Spark aggregates the shipments into the normal equations, with one entry per pair of co-occurring
factor levels. Their size depends on the number of levels, not the number of shipments.
"""

import json
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    equal_null,
    expr,
    from_json,
    inline,
    lit,
    struct,
)

from tallyworks.functions.arithmetic import ratio
from tallyworks.functions.columns import alias_columns
from tallyworks.models.least_squares import solve_normal_equations
from tallyworks.workspace import checkpoint

EFFECT_COLUMNS = {
    "warehouse_id": "warehouse_effect",
    "carrier": "carrier_effect",
    "product_line": "line_effect",
}


def lead_time_effects(shipments: DataFrame) -> DataFrame:
    """Return mean lead time and an additive least-squares fit for each combination of factors.

    Carrier and product line effects average 0 over all shipments, so a warehouse's effect is its
    lead time with an average carrier and product line. Raises ``ConvergenceError`` rather than
    returning a suboptimal fit.
    """
    grouped_df = checkpoint(
        shipments.groupBy(*EFFECT_COLUMNS).agg(
            *alias_columns(shipments=count("*"), days=F.sum("total_days"))
        )
    )
    schema = "array<struct<factor: string, level: string, effect: double>>"
    effects_array = from_json(lit(json.dumps(_fit_effects(grouped_df))), schema)
    effects_df = shipments.sparkSession.range(1, numPartitions=1).select(
        inline(effects_array)
    )
    for factor, effect_col in EFFECT_COLUMNS.items():
        factor_df = effects_df.filter(col("factor") == factor).select(
            "level", col("effect").alias(effect_col)
        )
        grouped_df = grouped_df.join(factor_df, equal_null(factor, "level")).drop(
            "level"
        )
    return grouped_df.select(
        *EFFECT_COLUMNS,
        "shipments",
        ratio("days", "shipments").alias("avg_days"),
        *EFFECT_COLUMNS.values(),
        expr(" + ".join(EFFECT_COLUMNS.values())).alias("fitted_days"),
    )


def _fit_effects(grouped_df: DataFrame) -> list[dict]:
    """Fit the model and return the centred ``effect`` of each ``factor`` and ``level``."""
    levels = [
        struct(*alias_columns(factor=lit(name), level=name)) for name in EFFECT_COLUMNS
    ]
    pairs = [
        struct(*alias_columns(row=row, column=column))
        for row, column in product(levels, levels)
    ]
    # Sums in hundredths of a day are exact integers, which keeps the equations consistent.
    entries = (
        grouped_df.select(inline(array(*pairs)), "shipments", "days")
        .groupBy("row", "column")
        .agg(
            F.sum("shipments").alias("shipments"),
            expr("bigint(100 * sum(days)) AS total"),
        )
        .collect()
    )
    entries.sort(key=repr)
    diagonal = [entry for entry in entries if entry.row == entry.column]
    if not diagonal:
        return []
    level_index = {entry.row: index for index, entry in enumerate(diagonal)}
    matrix = np.array(
        [
            (level_index[entry.row], level_index[entry.column], entry.shipments)
            for entry in entries
        ]
    )
    effects = (
        solve_normal_equations(*matrix.T, np.array([entry.total for entry in diagonal]))
        / 100
    )

    factors = np.array([entry.row.factor for entry in diagonal])
    weights = np.array([entry.shipments for entry in diagonal])
    base_factor, *other_factors = EFFECT_COLUMNS
    for factor in other_factors:
        mean = np.average(effects, weights=weights * (factors == factor))
        effects += mean * (factors == base_factor) - mean * (factors == factor)
    return [
        entry.row.asDict() | {"effect": effect}
        for entry, effect in zip(diagonal, effects)
    ]
