"""Quality suites and masked publishing on small handmade rows."""

from pyspark.sql import functions as F

from quarry import quality as Q
from quarry.jobs import users
from quarry.masking import MaskPolicy, apply_masks, publish_masked
from quarry.tables import read_table
from quarry.workspace import Workspace


def test_suite_rules_and_zero_denominators(spark):
    rows = [(1, None, "ab"), (2, 5, ""), (3, 6, None), (4, 7, "abcdefghijk"), (4, 7, "abcdefghijk")]
    df = spark.createDataFrame(rows, "id long, p long, code string")
    suite = [Q.NotNull("p", mostly=0.75), Q.LengthBetween("code", 1, 10), Q.LengthBetween("p", 1, 3)]
    got = {r["dataset_column"] + r["expectation"][-4:]: r for r in Q.quality_report(Q.validate(df, suite)).collect()}
    nn = got["p" + "null"]
    assert nn["element_count"] == 5 and nn["unexpected_count"] == 1 and abs(nn["unexpected_percent"] - 20.0) < 1e-9
    assert nn["success_status"] is True
    ln = got["code" + "ween"]
    assert ln["unexpected_count"] == 3 and abs(ln["unexpected_percent"] - 75.0) < 1e-9 and ln["success_status"] is False
    empty = Q.validate(df.filter(F.lit(False)), suite).collect()
    assert all(r["unexpected_percent"] is None and r["success_status"] is True for r in empty)


def test_documents_round_trip_and_bad_documents_give_no_rows(spark):
    rows = [("a", 1, None), ("a", 2, 3), ("b", 3, 4)]
    df = spark.createDataFrame(rows, "segment string, id long, p long")
    suite = [Q.NotNull("p")]
    docs = Q.validation_documents(df, suite, ["segment"])
    broken = spark.createDataFrame([("c", '{"success": true, "results": [')], "segment string, document string")
    flat = Q.flatten_results(docs.unionByName(broken), keep=["segment"]).collect()
    direct = Q.validate(df, suite, by=["segment"]).collect()
    def key(r):
        return (r["segment"], r["dataset_column"], r["success_status"], r["element_count"], r["unexpected_percent"] or -1.0)

    assert sorted(map(key, flat)) == sorted(map(key, direct))


def test_violations_are_sorted_and_empty_for_conforming_rows(spark):
    rows = [(1, None, "12345678901", "x" * 300, "s" * 21), (2, 3, "", "", "")]
    df = spark.createDataFrame(rows, "contact_id long, product_id long, billing_postal_code string, "
                                     "user_contact_email string, segment string")
    from quarry.jobs.quality import CONTACT_TABLE_RULES
    got = [r["violations"] for r in Q.with_violations(df, CONTACT_TABLE_RULES).collect()]
    assert got == [["billing_postal_code_length", "product_id_null", "segment_length", "user_contact_email_length"], []]


def test_masked_view_leaves_stored_values_unchanged(spark, tiny):
    masked = users.user_mask_publish_job(spark, tiny).collect()
    stored = {r["user_id"]: r for r in read_table(spark, tiny, "app_user").collect()}
    assert len(masked) == len(stored)
    for r in masked:
        s = stored[r["user_id"]]
        assert (r["user_login_id"] is None) == (s["user_login_id"] is None)
        assert r["user_login_id"] is None or 50000 <= r["user_login_id"] <= 75000
        assert r["user_pwd"] == (None if s["user_pwd"] is None else "xxxx")
        assert r["email"] == (None if s["email"] is None else s["email"][:1] + "XXX@XXXX.com")
        assert (r["first_name"], r["last_name"], r["username"]) == (s["first_name"], s["last_name"], s["username"])


def test_unmasking_column_by_column_reveals_originals(spark, tiny):
    ws = Workspace(spark, "test_unmask")
    table = ws.table("users")
    read_table(spark, tiny, "app_user").write.format("parquet").saveAsTable(table)
    policy = users.USER_POLICY
    for column in ["email", "user_pwd", "user_login_id"]:
        policy = policy.without(column)
        view = publish_masked(spark, table, ws.table("users_masked"), policy).select("user_id", column)
        original = spark.table(table).select("user_id", column)
        assert sorted(view.collect(), key=lambda r: r[0]) == sorted(original.collect(), key=lambda r: r[0])
    assert apply_masks(spark.table(table), MaskPolicy()).count() == spark.table(table).count()
