"""Jobs that build the facts of the sales schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry import sales as S
from quarry.plans.layout import Hash, create_table_as
from quarry.tables import read_table
from quarry.workspace import Workspace

SALES_FACT_SQL = """
WITH l AS (SELECT *, CAST(l_extendedprice AS DECIMAL(15,2)) AS e, CAST(l_discount AS DECIMAL(4,2)) AS d, CAST(l_tax AS DECIMAL(4,2)) AS t,
                  CAST(l_quantity AS SMALLINT) AS q FROM lineitem),
f AS (
  SELECT l_partkey AS "ProductKey", CAST(strftime(o_orderdate, '%Y%m%d') AS INTEGER) AS "OrderDateKey",
         CAST(strftime(l_shipdate, '%Y%m%d') AS INTEGER) AS "ShipDateKey", o_custkey AS "CustomerKey",
         'SO' || l_orderkey AS "SalesOrderNumber", CAST(l_linenumber AS SMALLINT) AS "SalesOrderLineNumber", q AS "OrderQuantity",
         CASE WHEN q <> 0 THEN CAST((2 * CAST(e * 10000 AS BIGINT) + q) // (2 * q) AS DECIMAL(19,4)) / 10000 END AS "UnitPrice",
         e AS "ExtendedAmount", CAST(d AS DOUBLE) AS "UnitPriceDiscountPct", CAST(e * d AS DOUBLE) AS "DiscountAmount",
         e - e * d AS "SalesAmount", round((e - e * d) * t, 4) AS "TaxAmt"
  FROM l JOIN orders ON l_orderkey = o_orderkey)
SELECT * FROM f WHERE NOT (COLUMNS(*) IS NULL)
"""

INVENTORY_BALANCE_SQL = """
WITH m AS (SELECT l_partkey AS p, CAST(l_shipdate AS DATE) AS d, CAST(l_quantity AS BIGINT) AS n, coalesce(l_returnflag = 'R', false) AS back
           FROM lineitem WHERE l_partkey IS NOT NULL AND l_shipdate IS NOT NULL AND l_quantity IS NOT NULL),
g AS (SELECT p, d, coalesce(sum(n) FILTER (WHERE back), 0) AS i, coalesce(sum(n) FILTER (WHERE NOT back), 0) AS o FROM m GROUP BY 1, 2)
SELECT p AS "ProductKey", CAST(strftime(d, '%Y%m%d') AS INTEGER) AS "DateKey", d AS "MovementDate", i AS "UnitsIn", o AS "UnitsOut",
       sum(i - o) OVER (PARTITION BY p ORDER BY d) AS "UnitsBalance"
FROM g
"""

RETENTION_SQL = """
WITH o AS (SELECT o_custkey AS c, date_trunc('month', o_orderdate) AS m, CAST(o_totalprice AS DECIMAL(18, 2)) AS p FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
f AS (SELECT c, min(m) AS first FROM o GROUP BY 1), s AS (SELECT first, count(*) AS everyone FROM f GROUP BY 1)
SELECT strftime(first, '%Y-%m') AS cohort_month, date_diff('month', first, m) AS months_since, count(DISTINCT c) AS customers, count(*) AS orders,
       coalesce(sum(p), 0) AS revenue, count(DISTINCT c) / any_value(everyone) AS retained_share
FROM o JOIN f USING (c) JOIN s USING (first) GROUP BY first, m
"""


def sales_fact_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the order-line fact distributed on its product; incomplete lines go to a quarantine.

    Lines are written once, in their buckets and partitioned by whether they are complete; fact and quarantine are views of the two parts.
    """
    ws = Workspace(spark, "sales_fact")
    built = S.order_lines(read_table(spark, data_dir, "lineitem"), read_table(spark, data_dir, "orders"))
    staged = create_table_as(built, ws.table("order_line_checked"), Hash("ProductKey", 60, rows_per_task=None, partition_by=("complete",)))
    spark.sql(f"CREATE VIEW {ws.table('order_line_quarantine')} AS SELECT * FROM {staged} WHERE NOT complete")
    spark.sql(f"CREATE VIEW {ws.table('order_line')} AS SELECT {', '.join(S.ORDER_LINE_COLUMNS)} FROM {staged} WHERE complete")
    return ws.read("order_line")


def product_inventory_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units in, units out and running balance per product and day, from shipped and returned order lines."""
    return S.inventory_balance(read_table(spark, data_dir, "lineitem"))


def customer_retention_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers keep ordering, and what they spend, in the months after their first order."""
    return S.retention_cohorts(read_table(spark, data_dir, "orders"))
