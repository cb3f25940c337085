"""Erasure requests: remove people's personal data from stored contact facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import trim_fold
from quarry.plans.file_table import FileTable

PERSONAL = ("billing_postal_code", "user_contact_email")


def erase_contacts(contacts: FileTable, requests: DataFrame, log: str) -> int:
    """Clear the personal columns of all rows that hold a requested e-mail, and log the number of rows.

    ``requests`` has the column ``email``; NULL and blank ones ask for nothing.  E-mails are equal if they
    differ only in case and outer spaces.  Files without such rows stay as they are, and repeating a request
    changes nothing.  ``log`` is a folder of Parquet files with a row per run: when, the version of the table
    that it left, and the number of rows erased.
    """
    asked = requests.select(trim_fold("email").alias("email")).where("email <> ''")
    cleared = {c: F.lit(None).cast("string") for c in PERSONAL}
    erased = contacts.update(F.lit(True), cleared, asked, {"email": trim_fold("user_contact_email")})
    entry = contacts.spark.range(1).select(F.current_timestamp().alias("erased_at"), F.lit(contacts.version).alias("version"),
                                           F.lit(erased).cast("long").alias("erased_rows"))
    entry.write.mode("append").parquet(log)
    return erased
