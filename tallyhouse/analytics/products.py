"""Product sales analytics by geography and time period.

Sales are aggregated before any window function, and every window is ordered by calendar period, so
best-selling products do not cause partition skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    date_sub,
    datediff,
    desc,
    expr,
    lag,
    lead,
    month,
    row_number,
)

from tallyhouse.functions.money import money_sum
from tallyhouse.functions.periods import QUARTERS
from tallyhouse.operators.joins import join_summary
from tallyhouse.operators.picking import top_per_group
from tallyhouse.operators.star import (
    PURCHASE_FILTER,
    filter_known_customers,
    filter_known_products,
    with_product,
)


def units_by_country(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate units, sales and distinct buyers by product name and customer country."""
    per_buyer = (
        with_product(sales, products, detail=True)
        .groupBy("product_name", "cus_id")
        .agg(F.sum("quantity").alias("quantity"), F.sum("total").alias("total"))
    )
    return (
        per_buyer.join(customers, "cus_id")
        .groupBy("product_name", "country")
        .agg(
            F.sum("quantity").alias("units_sold"),
            money_sum("total").alias("total_sales"),
            count("*").alias("customers"),
        )
    )


def compute_yoy_growth(product_facts: DataFrame) -> DataFrame:
    """Compare each product's quarterly sales with the same quarter exactly one year earlier."""
    quarterly_sales = (
        product_facts.filter("year IS NOT NULL")
        .groupBy("pdt_id", "product_name", "year", "quarter")
        .agg(money_sum("total_sales").alias("total_sales"))
    )
    prior_year_window = (
        Window.partitionBy("pdt_id", "quarter").orderBy("year").rangeBetween(-1, -1)
    )
    with_prior_sales = quarterly_sales.withColumn(
        "prior_sales", F.max("total_sales").over(prior_year_window)
    )
    growth = "CASE WHEN prior_sales > 0 THEN double(total_sales - prior_sales) / prior_sales END"
    return with_prior_sales.withColumn("growth", expr(growth))


def sales_cube(product_facts: DataFrame) -> DataFrame:
    """Cube sales and units by product and region at all-time, yearly and quarterly grain.

    Three grouping indicator columns distinguish subtotal nulls from null names, regions and dates.
    """
    grouping_sets = [
        [*product_cols, *region_cols, *time_cols]
        for product_cols in ([], ["product_name"])
        for region_cols in ([], ["region"])
        for time_cols in ([], ["year"], ["year", "quarter"])
    ]
    dimensions = grouping_sets[-1]
    cube = product_facts.groupingSets(grouping_sets, *dimensions).agg(
        expr("grouping(product_name) = 0 AS by_product"),
        expr("grouping(region) = 0 AS by_region"),
        expr(
            """CASE WHEN grouping(quarter) = 0 THEN 'quarter' WHEN grouping(year) = 0 THEN 'year'
                    ELSE 'all' END AS time_grain"""
        ),
        money_sum("total_sales").alias("total_sales"),
        F.sum("total_units").alias("total_units"),
    )
    indicator_cols = ["by_product", "by_region", "time_grain"]
    return cube.select(*indicator_cols, *dimensions, "total_sales", "total_units")


def pivot_quarterly_sales(product_facts: DataFrame) -> DataFrame:
    """Pivot sales per product name, region and year into one column per quarter."""
    quarter_cols = (
        money_sum(expr(f"CASE quarter WHEN '{label}' THEN total_sales END")).alias(
            label.lower()
        )
        for label in QUARTERS
    )
    grouped = product_facts.filter("year IS NOT NULL").groupBy(
        "product_name", "region", "year"
    )
    return grouped.agg(*quarter_cols, money_sum("total_sales").alias("year_total"))


def top_products_by_region(product_facts: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` best sellers per region and year, including ties, with their sales share."""
    group_keys = ["region", "year"]
    totals = (
        product_facts.filter("year IS NOT NULL AND total_sales IS NOT NULL")
        .groupBy(*group_keys, "pdt_id", "product_name")
        .agg(money_sum("total_sales").alias("total_sales"))
    )
    top_products = top_per_group(
        totals, group_keys, desc("total_sales"), n, rank="sales_rank"
    )
    market_totals = totals.groupBy(*group_keys).agg(
        F.sum("total_sales").alias("market_sales")
    )
    share = expr(
        "CASE WHEN market_sales > 0 THEN double(total_sales) / market_sales END"
    )
    return join_summary(top_products, market_totals, group_keys).select(
        *top_products.columns, share.alias("share")
    )


def seasonality(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sum units per product and calendar month across years, with a seasonal index averaging 1."""
    grouped = sales.filter(PURCHASE_FILTER).groupBy(
        "pdt_id", month("sale_date").alias("month")
    )
    profiles = (
        grouped.agg(F.sum("quantity").alias("units"))
        .groupBy("pdt_id")
        .agg(
            expr("map_from_entries(collect_list(struct(month, units))) AS by_month"),
            expr("sum(units) AS all_units"),
            expr("max(units) AS peak_units"),
        )
    )
    months = with_product(profiles, products).selectExpr(
        "*", "explode(sequence(1, 12)) AS month"
    )
    return months.selectExpr(
        "pdt_id",
        "product_name",
        "month",
        "zeroifnull(by_month[month]) AS units",
        "12 * double(units) / all_units AS seasonal_index",
        "units = peak_units AS is_peak",
    )


def rolling_demand(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's daily units, first to last sale, with a 28-day rolling sum."""
    valid_sales = sales.filter("sale_date IS NOT NULL AND quantity IS NOT NULL")
    daily_units = valid_sales.groupBy("pdt_id", expr("sale_date AS sold_on")).agg(
        F.sum("quantity").alias("sold")
    )
    product_window = Window.partitionBy("pdt_id")
    next_sale_date = lead("sold_on").over(product_window.orderBy("sold_on"))
    gap_filled = (
        filter_known_products(daily_units, products)
        .withColumn("until", coalesce(date_sub(next_sale_date, 1), "sold_on"))
        .selectExpr("*", "explode(sequence(0, datediff(until, sold_on))) AS step")
        .selectExpr(
            "pdt_id",
            "date_add(sold_on, step) AS sale_date",
            "if(step = 0, sold, 0) units",
        )
    )
    rolling_window = product_window.orderBy("sale_date").rowsBetween(-27, 0)
    return gap_filled.withColumn("units_28d", F.sum("units").over(rolling_window))


def reorder_intervals(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Summarize, per product, the days between each customer's consecutive orders.

    The exact median stores one counter per distinct interval length, not one per interval.
    """
    order_dates = (
        sales.filter(PURCHASE_FILTER).select("cus_id", "pdt_id", "sale_date").distinct()
    )
    order_window = Window.partitionBy("cus_id", "pdt_id").orderBy("sale_date")
    intervals = filter_known_customers(
        filter_known_products(order_dates, products), customers
    ).select(
        "pdt_id",
        row_number().over(order_window).alias("nth"),
        datediff("sale_date", lag("sale_date").over(order_window)).alias("gap"),
    )
    return (
        intervals.filter("gap IS NOT NULL")
        .groupBy("pdt_id")
        .agg(
            expr("count(*) AS reorders"),
            expr("count_if(nth = 2) AS repeat_customers"),
            expr("avg(gap) AS mean_days"),
            expr("median(gap) AS median_days"),
        )
    )
