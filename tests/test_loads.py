"""Bulk copies into declared tables: by position, NULLs kept, reruns and resets."""

import os
import tempfile

from quarry.ingest import copy_into
from quarry.jobs.loads import LabelledLoad, labelled_copy_load
from quarry.plans.layout import reset_tables
from quarry.sources.delimited import Field
from quarry.workspace import Workspace


def _write(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_copy_into_appends_by_position_and_reset_keeps_one_copy(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Zone rows made up for the test.
    path = _write(folder, "zones.txt", ["1|Alpha County|Élan |AV", "2||Béta|", "3|X|Y|Z"])
    ws = Workspace(spark, "test_copy")
    ddl = "id bigint, county string, city string, state string"

    def load():
        reset_tables(spark, ws.database, tables=["zone"])
        spark.sql(f"CREATE TABLE {ws.table('zone')} ({ddl}) USING parquet")
        copy_into(spark, ws.table("zone"), path, sep="|")

    load()
    copy_into(spark, ws.table("zone"), path, sep="|")
    assert ws.read("zone").count() == 6
    load()
    rows = sorted(tuple(r) for r in ws.read("zone").collect())
    assert rows == [(1, "Alpha County", "Élan ", "AV"), (2, None, "Béta", None), (3, "X", "Y", "Z")]


def test_cluster_settings_size_shuffles_to_the_input():
    from quarry.session import PARTITION_BYTES, cluster_settings, shuffle_partitions_for

    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024 ** 4) == 100 * 1024 ** 4 // PARTITION_BYTES
    conf = cluster_settings(10 * 1024 ** 3)
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true" and conf["spark.sql.shuffle.partitions"] == "40"


def test_labelled_loads_refuse_rejects_and_repeat(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "good.txt", ["1,a", "2,", ",c"])  # made-up rows
    _write(folder, "bad.txt", ["1,a", "x,b", "2,b,c"])
    fields = [Field("id", "bigint"), Field("name", "string")]
    loads = [LabelledLoad("COPY : Good", folder, fields, "good*"), LabelledLoad("COPY : Bad", folder, fields, "bad*")]
    ws = Workspace(spark, "test_labelled")
    wanted = {("COPY : Good", 3, 0, True, 3), ("COPY : Bad", 1, 2, False, 0)}
    for times in (1, 2):
        assert {tuple(r) for r in labelled_copy_load(spark, loads, ws=ws).collect()} == wanted
        assert ws.read("copy_good").count() == 3 * times and ws.read("copy_bad").count() == 0
        assert ws.read("load_audit").count() == 2 * times
    assert {r["loaded_rows"] for r in labelled_copy_load(spark, loads[1:], max_rejects=2, ws=ws).where("label = 'COPY : Bad'").collect()} == {1}
