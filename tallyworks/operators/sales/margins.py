"""Year-over-year margin bridge (price-volume-mix analysis) by month and category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, expr, lit

from tallyworks.functions.arithmetic import to_money, zero_if_null, ratio, sum_where
from tallyworks.functions.columns import alias_columns
from tallyworks.functions.dates import truncate_to_month
from tallyworks.operators.sales.facts import get_net_order_lines, with_category


def margin_bridge(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Decompose the year-over-year net profit change per month and category into five effects.

    Products with positive units in both months are comparable. For these, ``price_effect`` and
    ``cost_effect`` value the per-unit change at current units, ``volume_effect`` is prior-year
    profit times the growth in total units, and ``mix_effect`` is the residual from shifts between
    products. ``range_effect`` is the profit change of all other products. The effects sum to the
    total change. A month is included only if it has sales in both years.
    """
    units = col("units")
    prior_units = col("units_before")
    is_comparable = (units > 0) & (prior_units > 0)
    profit = expr("revenue - cost")
    prior_profit = expr("revenue_before - cost_before")
    unit_ratio = ratio(units, prior_units)

    price = sum_where(
        is_comparable, col("revenue") - unit_ratio * col("revenue_before")
    )
    cost = sum_where(is_comparable, unit_ratio * col("cost_before") - col("cost"))
    unit_growth = ratio(
        *(sum_where(is_comparable, n) for n in (units - prior_units, prior_units))
    )
    volume = sum_where(is_comparable, prior_profit) * zero_if_null(unit_growth)
    effects = alias_columns(
        prev_year_profit=to_money(F.sum(prior_profit)),
        profit=to_money(F.sum(profit)),
        volume_effect=volume,
        mix_effect=sum_where(is_comparable, profit - prior_profit)
        - price
        - cost
        - volume,
        price_effect=price,
        cost_effect=cost,
        range_effect=to_money(sum_where(~is_comparable, profit - prior_profit)),
        nearest=F.min("nearest"),
        furthest=F.max("furthest"),
    )
    month_window = Window.partitionBy("month")
    return (
        _aggregate_with_prior_year(items, orders, products)
        .groupBy("month", "category")
        .agg(*effects)
        .withColumn(
            "has_both",
            F.min("nearest").over(month_window) < F.max("furthest").over(month_window),
        )
        .filter("has_both")
        .drop("nearest", "furthest", "has_both")
    )


def _aggregate_with_prior_year(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate current and prior-year units, revenue and cost per product and month.

    ``nearest`` and ``furthest`` are the minimum and maximum year offsets (0 or 1) with sales.
    Monthly totals are exploded into the following year, so the order lines are scanned only once.
    """
    measures = {"units": "quantity", "revenue": "gross_revenue", "cost": "cost"}
    years_back = col("years_back")
    product_totals = (
        get_net_order_lines(
            items, orders.withColumn("month", truncate_to_month("order_date")), "month"
        )
        .groupBy("product_id", "month")
        .agg(*(F.sum(column).alias(name) for name, column in measures.items()))
        .withColumn("years_back", explode(lit([0, 1])))
        .groupBy("product_id", add_months("month", 12 * years_back).alias("month"))
        .agg(
            *(sum_where(years_back == 0, name).alias(name) for name in measures),
            *(
                sum_where(years_back == 1, name).alias(f"{name}_before")
                for name in measures
            ),
            *alias_columns(nearest=F.min(years_back), furthest=F.max(years_back)),
        )
    )
    return with_category(product_totals, products)
