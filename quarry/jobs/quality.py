"""Data-quality jobs over the contact facts and the trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import quality as Q
from quarry.functions.text import fold
from quarry.ingest import table_over_partition
from quarry.tables import read_table
from quarry.workspace import Workspace

# The contact facts' quality suite.
CONTACT_SUITE = [Q.NotNull("product_id"), Q.NotNull("billing_postal_code"),
                 Q.LengthBetween("user_contact_email", 1, 256), Q.LengthBetween("billing_postal_code", 1, 10)]
# The trips' quality suite, allowing a share of failures.
TRIP_SUITE = [Q.NotNull("pickup_geography_id", mostly=0.95), Q.NotNull("passenger_count", mostly=0.99),
              Q.LengthBetween("payment_type", 1, 3), Q.LengthBetween("pickup_lat_long", 1, 50)]
# Declared rules of the typed contact table: nullability and maximum lengths.
CONTACT_TABLE_RULES = [Q.ColumnRule("contact_id", nullable=False), Q.ColumnRule("product_id", nullable=False),
                    Q.ColumnRule("billing_postal_code", nullable=False, max_length=10),
                    Q.ColumnRule("user_contact_email", max_length=256), Q.ColumnRule("segment", max_length=20)]
SAMPLE_ROWS = 1000


def _suite_sql(table: str, checks: list[tuple[str, str, str, float, int, int]], source: str | None = None) -> str:
    """DuckDB statement of a suite: (kind, column, ..., mostly, low, high) per check."""
    parts, rows = ["count(*) AS n"], []
    for i, (kind, col, mostly, lo, hi) in enumerate(checks):
        if kind == "nn":
            parts += [f"count(*) FILTER (WHERE {col} IS NULL) AS u{i}", f"count(*) AS d{i}"]
            label = Q.NOT_NULL
        else:
            parts += [f"count(*) FILTER (WHERE {col} IS NOT NULL AND length({col}) NOT BETWEEN {lo} AND {hi}) AS u{i}",
                      f"count({col}) AS d{i}"]
            label = Q.LENGTH_BETWEEN
        rows.append(f"SELECT '{label}' AS e, '{col}' AS c, n, u{i} AS u, "
                    f"CASE WHEN d{i} > 0 THEN u{i} / d{i} * 100 END AS p, {mostly} AS mostly FROM a")
    src = source or table
    return f"""
WITH a AS (SELECT {', '.join(parts)} FROM {src}),
r AS ({' UNION ALL '.join(rows)})
SELECT coalesce(p <= (1 - mostly) * 100, true) AS success_status, e AS expectation, c AS dataset_column,
       n AS element_count, p AS unexpected_percent, 100 - p AS success_percent, e || ' - ' || c AS expectation_column,
       u AS unexpected_count, n * (100 - p) / 100 AS success_count_estimate
FROM r
"""


_CONTACT_CHECKS = [("nn", "product_id", 1.0, 0, 0), ("nn", "billing_postal_code", 1.0, 0, 0),
                   ("len", "user_contact_email", 1.0, 1, 256), ("len", "billing_postal_code", 1.0, 1, 10)]
CONTACT_QUALITY_SQL = _suite_sql("contact_fact", _CONTACT_CHECKS)
TRIP_QUALITY_SQL = _suite_sql("taxi_trip", [("nn", "pickup_geography_id", 0.95, 0, 0), ("nn", "passenger_count", 0.99, 0, 0),
                                            ("len", "payment_type", 1.0, 1, 3), ("len", "pickup_lat_long", 1.0, 1, 50)])
SAMPLE_THEN_FULL_SQL = f"""
SELECT 'sample' AS scope, * FROM ({_suite_sql("contact_fact", _CONTACT_CHECKS,
                                              "(SELECT * FROM contact_fact ORDER BY contact_id LIMIT 1000)")})
UNION ALL
SELECT 'full' AS scope, * FROM ({CONTACT_QUALITY_SQL})
"""

EXPECT_NOT_NULL_SQL = """
SELECT coalesce(count(*) FILTER (WHERE product_id IS NULL) / nullif(count(*), 0) * 100 <= 0, true) AS success,
       count(*) AS element_count, count(*) FILTER (WHERE product_id IS NULL) AS unexpected_count,
       count(*) FILTER (WHERE product_id IS NULL) / nullif(count(*), 0) * 100 AS unexpected_percent
FROM contact_fact
"""

EXPECT_LENGTH_SQL = """
WITH a AS (SELECT count(*) AS n, count(user_contact_email) AS d,
                  count(*) FILTER (WHERE user_contact_email IS NOT NULL AND length(user_contact_email) NOT BETWEEN 1 AND 256) AS u
           FROM contact_fact)
SELECT coalesce(u / nullif(d, 0) * 100 <= 0, true) AS success, n AS element_count, u AS unexpected_count,
       u / nullif(d, 0) * 100 AS unexpected_percent
FROM a
"""

FLATTEN_RESULTS_SQL = """
WITH a AS (
  SELECT segment, count(*) AS n,
         count(*) FILTER (WHERE product_id IS NULL) AS u0,
         count(*) FILTER (WHERE billing_postal_code IS NULL) AS u1,
         count(*) FILTER (WHERE user_contact_email IS NOT NULL AND length(user_contact_email) NOT BETWEEN 1 AND 256) AS u2,
         count(user_contact_email) AS d2,
         count(*) FILTER (WHERE billing_postal_code IS NOT NULL AND length(billing_postal_code) NOT BETWEEN 1 AND 10) AS u3,
         count(billing_postal_code) AS d3
  FROM contact_fact WHERE segment IS NOT NULL GROUP BY segment),
r AS (
  SELECT segment, 'expect_column_values_to_not_be_null' AS e, 'product_id' AS c, n, u0 / n * 100 AS p FROM a
  UNION ALL SELECT segment, 'expect_column_values_to_not_be_null', 'billing_postal_code', n, u1 / n * 100 FROM a
  UNION ALL SELECT segment, 'expect_column_value_lengths_to_be_between', 'user_contact_email', n, CASE WHEN d2 > 0 THEN u2 / d2 * 100 END FROM a
  UNION ALL SELECT segment, 'expect_column_value_lengths_to_be_between', 'billing_postal_code', n, CASE WHEN d3 > 0 THEN u3 / d3 * 100 END FROM a)
SELECT segment, coalesce(p <= 0, true) AS success_status, e AS expectation, c AS dataset_column, n AS element_count,
       p AS unexpected_percent
FROM r
"""

EMAILS_PER_SEGMENT_SQL = """
SELECT lower(rtrim(segment)) AS segment, count(*) AS row_count, count(user_contact_email) AS email_count,
       count(DISTINCT contact_id) AS distinct_contacts
FROM contact_fact GROUP BY 1
"""

TYPED_CONFORM_SQL = """
SELECT *, list_sort(list_filter([
    CASE WHEN billing_postal_code IS NOT NULL AND length(billing_postal_code) > 10 THEN 'billing_postal_code_length' END,
    CASE WHEN billing_postal_code IS NULL THEN 'billing_postal_code_null' END,
    CASE WHEN contact_id IS NULL THEN 'contact_id_null' END,
    CASE WHEN product_id IS NULL THEN 'product_id_null' END,
    CASE WHEN segment IS NOT NULL AND length(segment) > 20 THEN 'segment_length' END,
    CASE WHEN user_contact_email IS NOT NULL AND length(user_contact_email) > 256 THEN 'user_contact_email_length' END
  ], lambda x: x IS NOT NULL)) AS violations
FROM contact_fact
"""


def _contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contact_fact")


def _overwrite_results(report: DataFrame, ws: Workspace, name: str = "quality_results") -> DataFrame:
    report.write.mode("overwrite").format("parquet").saveAsTable(ws.table(name))
    return ws.read(name)


def contact_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the contact suite in one pass and overwrite the quality results table."""
    ws = Workspace(spark, "contact_quality")
    return _overwrite_results(Q.quality_report(Q.validate(_contacts(spark, data_dir), CONTACT_SUITE)), ws)


def _single(check) -> callable:
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        r = Q.validate(_contacts(spark, data_dir), [check])
        return r.select(F.col("success_status").alias("success"), "element_count", "unexpected_count",
                        "unexpected_percent")
    return job


def expect_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """product_id of the contact facts is never NULL (mostly 1.0)."""
    return _single(Q.NotNull("product_id"))(spark, data_dir)


def expect_length_between_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL e-mails of the contact facts are 1 to 256 characters long (mostly 1.0)."""
    return _single(Q.LengthBetween("user_contact_email", 1, 256))(spark, data_dir)


def contact_quality_sample_then_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try the suite on the 1,000 rows with the smallest contact ids, then on every row."""
    contacts = _contacts(spark, data_dir)
    sample = contacts.orderBy("contact_id").limit(SAMPLE_ROWS)
    scoped = [Q.quality_report(Q.validate(df, CONTACT_SUITE)).select(F.lit(s).alias("scope"), "*")
              for s, df in (("sample", sample), ("full", contacts))]
    return scoped[0].unionByName(scoped[1])


def trip_quality_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trip suite (completeness and lengths, allowing a share of failures) and overwrite the results table."""
    ws = Workspace(spark, "trip_quality")
    trips = read_table(spark, data_dir, "taxi_trip")
    return _overwrite_results(Q.quality_report(Q.validate(trips, TRIP_SUITE)), ws)


def flatten_validation_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each segment's contacts, store the result documents, then flatten them."""
    ws = Workspace(spark, "validation_documents")
    contacts = _contacts(spark, data_dir).filter(F.col("segment").isNotNull())
    Q.validation_documents(contacts, CONTACT_SUITE, ["segment"]).write.format("parquet").saveAsTable(ws.table("documents"))
    return Q.flatten_results(ws.read("documents"), keep=["segment"])


def emails_per_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact rows, present e-mails and distinct contacts per customer segment."""
    return (_contacts(spark, data_dir).groupBy(fold("segment").alias("segment"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.count("user_contact_email").alias("email_count"),
                 F.count_distinct("contact_id").alias("distinct_contacts")))


def typed_table_conform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every contact row against the declared rules in one pass and write it once,
    partitioned by acceptance: the typed table is a catalog table over the conforming
    partition, the quarantine (rows with their reasons) a view of the other."""
    ws = Workspace(spark, "typed_conform")
    checked = Q.with_violations(_contacts(spark, data_dir), CONTACT_TABLE_RULES)
    staged = ws.table("contact_checked")
    (checked.withColumn("accepted", F.size("violations") == 0)
            .write.partitionBy("accepted").format("parquet").saveAsTable(staged))
    table_over_partition(spark, ws.table("contact_typed"), staged, "accepted=true",
                         [c for c in checked.columns if c != "violations"])
    spark.sql(f"CREATE VIEW {ws.table('contact_quarantine')} AS SELECT * FROM {staged} WHERE NOT accepted")
    return spark.table(staged).select(*checked.columns)
