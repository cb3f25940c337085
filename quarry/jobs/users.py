"""Publishing user accounts to restricted readers with masked columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.masking import MaskPolicy, publish_masked
from quarry.plans.layout import create_table_as, insert_values
from quarry.tables import read_table, table_path
from quarry.workspace import Workspace

# Masks applied to user accounts: random login ids, partial e-mails, hidden passwords.
USER_POLICY = MaskPolicy({"user_login_id": ("random", 50000, 75000), "email": "email", "user_pwd": "default"})

USER_UNMASKED_SQL = "SELECT user_id, first_name, last_name, username, email FROM app_user"


def _register_users(spark: SparkSession, data_dir: str, ws: Workspace) -> str:
    table = ws.table("app_user")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{table_path(data_dir, 'app_user')}'")
    return table


def user_mask_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the masked user view; the stored accounts are not changed."""
    ws = Workspace(spark, "user_masks")
    table = _register_users(spark, data_dir, ws)
    return publish_masked(spark, table, ws.table("app_user_masked"), USER_POLICY)


def unmask_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the masked user view without the e-mail mask; the other masks stay."""
    ws = Workspace(spark, "user_unmask")
    table = _register_users(spark, data_dir, ws)
    view = ws.table("app_user_masked")
    publish_masked(spark, table, view, USER_POLICY)
    return publish_masked(spark, table, view, USER_POLICY.without("email"))


# Invented accounts, with their columns in another order than the table's.
NEW_USER_COLUMNS = ["username", "email", "first_name", "user_pwd", "user_login_id"]
NEW_USERS = [("renka7", "renka7@example.org", "Ren", "first-one", 51001), ("velos8", None, "Vel", "second-one", 51002),
             ("lumis9", "lumis9@example.org", "Élu", "third-one", 51003)]


def insert_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add accounts given as literal values to a stored copy of the accounts, which generates their ids."""
    ws = Workspace(spark, "insert_values")
    table = create_table_as(read_table(spark, data_dir, "app_user"), ws.table("app_user"))
    insert_values(spark, table, NEW_USER_COLUMNS, NEW_USERS, identity="user_id")
    return spark.table(table)
