"""Data-quality checks.

A suite is a list of check specs.  ``validate`` computes every check of the
suite in a single aggregation over the input (one scan, partial aggregates
combined map-side), then turns the one aggregate row per group into one
result row per check.  Percentages follow these rules:

* not-NULL checks divide the NULL rows by all rows;
* length checks skip NULLs and divide the out-of-bounds values by the
  non-NULL rows; lengths count characters, blanks included, both bounds allowed;
* a zero denominator gives a NULL percentage, which passes;
* a check passes when ``unexpected_percent <= (1 - mostly) x 100``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL = "expect_column_values_to_not_be_null"
LENGTH_BETWEEN = "expect_column_value_lengths_to_be_between"


@dataclass(frozen=True)
class NotNull:
    column: str
    mostly: float = 1.0
    expectation = NOT_NULL

    def unexpected(self) -> Column:
        return F.count_if(F.col(self.column).isNull())

    def denominator(self) -> Column:
        return F.count(F.lit(1))


@dataclass(frozen=True)
class LengthBetween:
    column: str
    low: int
    high: int
    mostly: float = 1.0
    expectation = LENGTH_BETWEEN

    def unexpected(self) -> Column:
        c = F.col(self.column)
        return F.count_if(c.isNotNull() & ~F.char_length(c).between(self.low, self.high))

    def denominator(self) -> Column:
        return F.count(self.column)


RESULT_COLUMNS = ["success_status", "expectation", "dataset_column", "element_count", "unexpected_percent",
                  "unexpected_count"]


def _aggregate(df: DataFrame, suite: Sequence, by: Sequence[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("element_count")]
    for i, check in enumerate(suite):
        aggs += [check.unexpected().alias(f"_u{i}"), check.denominator().alias(f"_d{i}")]
    grouped = df.groupBy(*by) if by else df
    return grouped.agg(*aggs)


def _result_struct(check, i: int) -> Column:
    pct = F.try_divide(F.col(f"_u{i}").cast("double"), F.col(f"_d{i}").cast("double")) * 100
    success = F.coalesce(pct <= F.lit((1 - check.mostly) * 100), F.lit(True))
    return F.struct(success.alias("success_status"), F.lit(check.expectation).alias("expectation"),
                    F.lit(check.column).alias("dataset_column"), F.col("element_count"),
                    pct.alias("unexpected_percent"), F.col(f"_u{i}").alias("unexpected_count"))


def validate(df: DataFrame, suite: Sequence, by: Sequence[str] = ()) -> DataFrame:
    """One result row per check (and per group of ``by``), from one pass over ``df``."""
    agg = _aggregate(df, suite, by)
    results = F.array(*[_result_struct(c, i) for i, c in enumerate(suite)])
    return agg.select(*by, F.inline(results))


def quality_report(results: DataFrame) -> DataFrame:
    """Add success_percent, expectation_column and success_count_estimate to check results."""
    success_pct = F.lit(100.0) - F.col("unexpected_percent")
    return results.select(
        "success_status", "expectation", "dataset_column", "element_count", "unexpected_percent",
        success_pct.alias("success_percent"),
        F.concat_ws(" - ", "expectation", "dataset_column").alias("expectation_column"),
        "unexpected_count",
        (F.col("element_count") * success_pct / 100).alias("success_count_estimate"))


# Shape of a serialized validation result document.
DOCUMENT_SCHEMA = ("struct<success:boolean, results:array<struct<success:boolean, "
                   "expectation_config:struct<type:string, kwargs:struct<column:string>>, "
                   "result:struct<element_count:bigint, unexpected_percent:double>>>>")


def validation_documents(df: DataFrame, suite: Sequence, by: Sequence[str]) -> DataFrame:
    """Run the suite per group and serialize each group's results as one JSON document
    (``success`` is true when every check passes; NULL percentages are written as null)."""
    agg = _aggregate(df, suite, by)
    results = []
    for i, check in enumerate(suite):
        r = _result_struct(check, i)
        results.append(F.struct(
            r["success_status"].alias("success"),
            F.struct(F.lit(check.expectation).alias("type"),
                     F.struct(F.lit(check.column).alias("column")).alias("kwargs")).alias("expectation_config"),
            F.struct(F.col("element_count").alias("element_count"),
                     r["unexpected_percent"].alias("unexpected_percent")).alias("result")))
    every = F.lit(True)
    for i, check in enumerate(suite):
        every = every & _result_struct(check, i)["success_status"]
    doc = F.struct(every.alias("success"), F.array(*results).alias("results"))
    return agg.select(*by, F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))


def flatten_results(docs: DataFrame, column: str = "document", keep: Sequence[str] = ()) -> DataFrame:
    """One row per check result of each document; documents that do not parse give no rows."""
    parsed = docs.select(*keep, F.from_json(F.col(column), DOCUMENT_SCHEMA).alias("_d"))
    return parsed.select(*keep, F.explode("_d.results").alias("_r")).select(
        *keep,
        F.col("_r.success").alias("success_status"),
        F.col("_r.expectation_config.type").alias("expectation"),
        F.col("_r.expectation_config.kwargs.column").alias("dataset_column"),
        F.col("_r.result.element_count").alias("element_count"),
        F.col("_r.result.unexpected_percent").alias("unexpected_percent"))


@dataclass(frozen=True)
class ColumnRule:
    """Declared rule of one column: nullability and maximum length in characters."""
    column: str
    nullable: bool = True
    max_length: int | None = None


def with_violations(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Add ``violations``: the broken rules (``<column>_null``, ``<column>_length``) in
    ascending order, empty when the row conforms.  An empty string is not NULL."""
    checks = []
    for r in rules:
        c = F.col(r.column)
        if not r.nullable:
            checks.append((f"{r.column}_null", c.isNull()))
        if r.max_length is not None:
            checks.append((f"{r.column}_length", c.isNotNull() & (F.char_length(c) > r.max_length)))
    checks.sort(key=lambda check: check[0])
    found = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return df.withColumn("violations", found)
