"""A shop's monthly sales and customers by region and product category, with all subtotals."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.functions.columns import as_measure, period_start
from metricloom.sources import schemas
from metricloom.sources.reports import write_reports
from metricloom.sources.scratch import materialize, scratch_path
from metricloom.sources.tables import ExportReader

UNKNOWN = "unknown"
# Tolerance relative to the sum of absolute amounts: floating-point sums depend on summation order.
ROUNDING = 1e-9

_CELL = ["breakdown", "region", "category"]
_LINE_SUMS = (
    "revenue",
    "magnitude",
    "n_lines",
    "n_unknown_amount",
    "n_unknown_category",
)


class TotalsMismatchError(RuntimeError):
    """Raised when a dashboard breakdown does not reconcile with the monthly total."""


class Shop(NamedTuple):
    """A shop's input tables. The first column of each table except ``lines`` is a unique key."""

    lines: DataFrame
    orders: DataFrame
    customers: DataFrame
    nations: DataFrame
    regions: DataFrame
    parts: DataFrame


def customer_months(shop: Shop) -> DataFrame:
    """Aggregate sales by customer, month and ``category``; a null category marks the subtotal.

    An order can span categories, so the all-category subtotal is computed from line items. This
    makes distinct order and customer counts additive downstream. Line items without a dated order
    have a null month.
    """
    amount = as_measure("l_extendedprice") * (1 - as_measure("l_discount"))
    rollup_levels = F.explode(
        F.array(F.coalesce("p_type", F.lit(UNKNOWN)), F.lit(None))
    )
    per_order = (
        shop.lines.join(shop.parts, F.col("l_partkey") == F.col("p_partkey"), "left")
        .withColumn("category", rollup_levels)
        .groupBy(F.col("l_orderkey").alias("o_orderkey"), "category")
        .agg(
            F.sum(amount).alias("revenue"),
            F.sum(F.abs(amount)).alias("magnitude"),
            F.count("*").alias("n_lines"),
            F.count_if(amount.isNull()).alias("n_unknown_amount"),
            F.count_if(F.col("p_type").isNull()).alias("n_unknown_category"),
        )
    )
    month = period_start("o_orderdate", "month").alias("month_start")
    sales = (
        per_order.join(shop.orders, "o_orderkey", "left")
        .groupBy(F.col("o_custkey").alias("c_custkey"), month, "category")
        .agg(
            F.count("*").alias("n_orders"),
            *(F.sum(name).alias(name) for name in _LINE_SUMS),
        )
    )
    first_month = F.min("month_start").over(Window.partitionBy("c_custkey"))
    nation_regions = shop.nations.join(
        shop.regions, F.col("n_regionkey") == F.col("r_regionkey")
    )
    customer_regions = shop.customers.join(
        nation_regions, F.col("c_nationkey") == F.col("n_nationkey")
    )
    flagged = sales.withColumn("is_new", F.col("month_start") == first_month)
    return flagged.join(
        customer_regions.select("c_custkey", "r_name"), "c_custkey", "left"
    )


def data_faults(sales: DataFrame) -> DataFrame:
    """Return one row of counts: excluded line items, sales, and sales with missing values."""
    is_sale = F.col("month_start").isNotNull()
    count_exprs = {
        "n_left_out": F.when(~is_sale, F.col("n_lines")),
        "n_sales": F.when(is_sale, F.col("n_lines")),
        "n_unknown_amount": F.when(is_sale, F.col("n_unknown_amount")),
        "n_unknown_region": F.when(
            is_sale & F.col("r_name").isNull(), F.col("n_lines")
        ),
        "n_unknown_category": F.when(is_sale, F.col("n_unknown_category")),
    }
    sums = (F.sum(expr).alias(name) for name, expr in count_exprs.items())
    return sales.filter(F.col("category").isNull()).agg(*sums).fillna(0)


def sales_dashboard(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue, orders, customers and growth.

    Results are reported in total, by region, by category, and by region and category.
    """
    rollup_levels = F.explode(
        F.array(F.coalesce("r_name", F.lit(UNKNOWN)), F.lit(None))
    )
    sales_cube = (
        sales.filter(F.col("month_start").isNotNull())
        .withColumn("region", rollup_levels)
        .groupBy("region", "category", "month_start")
        .agg(
            F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
            F.sum("n_orders").alias("n_orders"),
            F.count("c_custkey").alias("n_customers"),
            F.count(F.when(F.col("is_new"), F.col("c_custkey"))).alias(
                "n_new_customers"
            ),
        )
    )
    dimensions = F.concat_ws(
        "_", *(F.when(F.col(name).isNotNull(), name) for name in _CELL[1:])
    )
    breakdown = (
        F.when(dimensions == "", "total").otherwise(dimensions).alias("breakdown")
    )
    ratios = {
        "month_ratio": _lagged_revenue_ratio(1),
        "year_ratio": _lagged_revenue_ratio(12),
    }
    return sales_cube.select(breakdown, "*").fillna("all", _CELL).withColumns(ratios)


def require_matching_totals(dashboard: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the dashboard, or raise if any breakdown's revenue differs from the monthly total."""
    sums = [F.sum(name).alias(name) for name in ("revenue", "magnitude")]
    totals = (
        sales.filter(F.col("category").isNull())
        .groupBy("month_start")
        .agg(*sums)
        .fillna(0)
    )
    actual = dashboard.groupBy("breakdown", "month_start").agg(
        F.sum("revenue").alias("added_up")
    )
    is_mismatch = F.abs(F.col("added_up") - F.col("revenue")) > ROUNDING * F.col(
        "magnitude"
    )
    if (
        mismatch := actual.join(totals, "month_start")
        .filter(is_mismatch)
        .drop("magnitude")
        .first()
    ):
        raise TotalsMismatchError(f"the revenue does not add up: {mismatch.asDict()}")
    return dashboard


def _lagged_revenue_ratio(n_months: int) -> Column:
    month_index = 12 * F.year("month_start") + F.month("month_start")
    lag_window = (
        Window.partitionBy(_CELL)
        .orderBy(month_index)
        .rangeBetween(-n_months, -n_months)
    )
    return F.try_divide("revenue", F.max("revenue").over(lag_window))


def run_study(
    spark: SparkSession,
    lines_path: str,
    orders_path: str,
    customers_path: str,
    nations_path: str,
    regions_path: str,
    parts_path: str,
    output_dir: str,
    export_format: str = "auto",
    date_spellings: Sequence[str] = (),
) -> DataFrame:
    """Write the reconciled sales dashboard and data quality reports; return the dashboard."""
    reader = ExportReader(spark, export_format, date_spellings=date_spellings)
    paths = (
        lines_path,
        orders_path,
        customers_path,
        nations_path,
        regions_path,
        parts_path,
    )
    sales = materialize(
        customer_months(Shop(*map(reader.read, paths, schemas.SHOP_EXPORTS)))
    )
    outputs = {
        "dashboard": lambda: require_matching_totals(
            materialize(sales_dashboard(sales)), sales
        ),
        "data_faults": lambda: data_faults(sales),
        "unreadable_values": reader.unreadable_values,
    }
    return write_reports(spark, output_dir, outputs)["dashboard"]


def shop_sales_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales, new customers and growth by region and category, with subtotals."""
    paths = (f"{data_dir}/{table.name}.parquet" for table in schemas.SHOP_EXPORTS)
    return run_study(spark, *paths, scratch_path(spark, "shop_sales_dashboard"))
