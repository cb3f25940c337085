"""Facts of the sales schema: order lines and the inventory balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.temporal import date_to_key, year_month

ORDER_LINE_COLUMNS = ["ProductKey", "OrderDateKey", "ShipDateKey", "CustomerKey", "SalesOrderNumber", "SalesOrderLineNumber", "OrderQuantity",
                      "UnitPrice", "ExtendedAmount", "UnitPriceDiscountPct", "DiscountAmount", "SalesAmount", "TaxAmt"]


def order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order line with its order's keys and its amounts, and whether it is ``complete``.

    Amounts are exact decimals, rounded half up to four places at the end.  A line without an
    order, with quantity 0 or with a value missing is incomplete.
    """
    joined = lines.join(orders.select("o_orderkey", "o_custkey", "o_orderdate"), F.col("l_orderkey") == F.col("o_orderkey"), "left")
    money = lambda c: c.cast("decimal(19,4)")
    extended = F.col("l_extendedprice").try_cast("decimal(15,2)")
    discount, tax = F.col("l_discount").try_cast("decimal(4,2)"), F.col("l_tax").try_cast("decimal(4,2)")
    sales = extended - extended * discount
    quantity = F.col("l_quantity").try_cast("smallint")
    built = joined.select(
        F.col("l_partkey").alias("ProductKey"), date_to_key("o_orderdate").alias("OrderDateKey"), date_to_key("l_shipdate").alias("ShipDateKey"),
        F.col("o_custkey").alias("CustomerKey"), F.concat(F.lit("SO"), F.col("l_orderkey").cast("string")).alias("SalesOrderNumber"),
        F.col("l_linenumber").try_cast("smallint").alias("SalesOrderLineNumber"), quantity.alias("OrderQuantity"),
        money(F.try_divide(extended, quantity.cast("decimal(10,0)"))).alias("UnitPrice"), money(extended).alias("ExtendedAmount"),
        discount.cast("double").alias("UnitPriceDiscountPct"), (extended * discount).cast("double").alias("DiscountAmount"),
        money(sales).alias("SalesAmount"), money(sales * tax).alias("TaxAmt"))
    complete = F.lit(True)
    for c in ORDER_LINE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return built.withColumn("complete", complete)


def inventory_balance(lines: DataFrame) -> DataFrame:
    """Units in (returned lines), units out and the running balance per product and day.

    Lines are summed per product and day first, so the running sum sees at most one row a day.
    """
    units, returned = F.col("l_quantity").cast("long"), F.coalesce(F.col("l_returnflag") == "R", F.lit(False))
    daily = (lines.select(F.col("l_partkey").alias("ProductKey"), F.to_date("l_shipdate").alias("MovementDate"), units.alias("_units"), returned.alias("_in"))
             .dropna().groupBy("ProductKey", "MovementDate")
             .agg(F.sum(F.when(F.col("_in"), F.col("_units")).otherwise(0)).alias("UnitsIn"),
                  F.sum(F.when(F.col("_in"), 0).otherwise(F.col("_units"))).alias("UnitsOut")))
    upto = Window.partitionBy("ProductKey").orderBy("MovementDate").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("ProductKey", date_to_key("MovementDate").alias("DateKey"), "MovementDate", "UnitsIn", "UnitsOut",
                        F.sum(F.col("UnitsIn") - F.col("UnitsOut")).over(upto).alias("UnitsBalance"))


def retention_cohorts(orders: DataFrame) -> DataFrame:
    """Customers who order again, their orders and revenue, by month of first order and months since then.

    Orders without a customer or a date are left out.
    """
    months = F.year("o_orderdate") * 12 + F.month("o_orderdate")
    monthly = (orders.where("o_custkey IS NOT NULL AND o_orderdate IS NOT NULL")
               .groupBy("o_custkey", months.alias("month"))
               .agg(F.count("*").alias("n"), F.sum(F.col("o_totalprice").cast("decimal(18,2)")).alias("total"), F.min("o_orderdate").alias("day")))
    customer, cohort = Window.partitionBy("o_custkey"), Window.partitionBy("cohort_month")
    since = F.col("month") - F.min("month").over(customer)
    return (monthly.select(year_month(F.min("day").over(customer)).alias("cohort_month"), since.cast("int").alias("months_since"), "n", "total")
            .groupBy("cohort_month", "months_since")
            .agg(F.count("*").alias("customers"), F.sum("n").alias("orders"), F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(29,2)").alias("revenue"))
            .withColumn("retained_share", F.col("customers") / F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(cohort)))
