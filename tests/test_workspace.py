"""Workspaces live under the session's shared checkpoint folder and never collide."""

from quarry.workspace import Workspace, shared_root


def test_workspaces_are_unique_and_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    a, b = Workspace(spark, "same purpose"), Workspace(spark, "same purpose")
    assert a.database != b.database and a.root != b.root
    assert a.root.startswith(root) and a.path("zone").startswith(a.root)
    spark.sql(f"CREATE TABLE {a.table('t')} USING parquet AS SELECT 1 AS v")
    location = [r for r in spark.sql(f"DESCRIBE TABLE EXTENDED {a.table('t')}").collect() if r[0] == "Location"][0][1]
    assert a.root.split(":")[-1].lstrip("/") in location
