"""Landed API payloads: exchange-rate responses and base64-encoded documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.functions.temporal import midnight_utc

# Shape of an exchange-rate response; rates are read as text so exponent forms
# keep their value until they are cast to the history's decimal type.
RATE_RESPONSE_SCHEMA = "struct<success:boolean, base:string, date:string, rates:map<string,string>>"
RATE_TYPE = "decimal(18,5)"


def rate_rows(payloads: DataFrame, payload: str = "payload", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per rates entry of each response that parses and has a rates object.

    ``date`` is the response's date at midnight UTC, ``currencyFrom`` its base,
    ``currencyTo`` the entry's key as written and ``rate`` the number rounded
    half up to 5 decimals.  Failed responses (no rates object) give no rows.
    """
    parsed = payloads.select(*keep, F.when(J.parse(payload).isNotNull(), F.from_json(payload, RATE_RESPONSE_SCHEMA)).alias("_r"))
    exploded = parsed.select(*keep, F.col("_r.base").alias("_base"), F.col("_r.date").alias("_date"),
                             F.explode("_r.rates").alias("_cur", "_rate"))
    day = F.try_to_date(F.col("_date"), "yyyy-MM-dd")
    return exploded.select(midnight_utc(day).alias("date"),
                           F.col("_base").alias("currencyFrom"),
                           F.col("_cur").alias("currencyTo"),
                           F.col("_rate").try_cast(RATE_TYPE).alias("rate"),
                           *keep)


def decode_base64_text(encoded: Column) -> Column:
    """Base64 text decoded to UTF-8 text; NULL when it is not base64 or not valid UTF-8."""
    return F.try_validate_utf8(F.try_to_binary(encoded, F.lit("base64")).cast("string"))


def decode_payloads(df: DataFrame, column: str, fields: dict[str, str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode a base64 payload column, parse the JSON inside and flag bad rows.

    ``fields`` maps output names to JSON paths of scalars to extract.  Rows that
    fail to decode or parse get NULLs and ``is_valid = false`` instead of
    failing the job.
    """
    text = decode_base64_text(F.col(column))
    staged = df.select(*keep, text.alias("payload_text"))
    doc = J.parse(F.col("payload_text"))
    staged = staged.withColumn("_doc", doc)
    out = [F.col(k) for k in keep] + [F.col("payload_text")]
    out += [J.scalar_text(F.col("_doc"), path).alias(name) for name, path in fields.items()]
    out += [(F.col("payload_text").isNotNull() & F.col("_doc").isNotNull()).alias("is_valid")]
    return staged.select(*out)


def read_response_files(spark, path: str) -> DataFrame:
    """Read landed API response files (one JSON document per file, pretty-printed or not)
    as (fetched_file, payload) rows, ready for ``rate_rows``."""
    docs = spark.read.text(path, wholetext=True)
    return docs.select(F.col("_metadata.file_path").alias("fetched_file"), F.col("value").alias("payload"))
