import random

from pyspark.sql import functions as F

from quarry.llm.mixing import mix_sources, mixed_documents, source_targets

SCHEMA = "doc_id long, source string, text string, size string, number int"


def targets_by_hand(sizes, weights, budget, repeats):
    """Reshare what is over the limit by weight until no source is above it."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), budget * sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total >= repeats * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: float(repeats * sizes[s]) for s in over}
        left -= sum(target[s] for s in over)
        free -= over
    return target


def made_up(n, seed=4):
    """Invented documents; one source has a third of all rows, another is null."""
    rng = random.Random(seed)
    names = ["hot"] * 5 + ["é", "Z", "a", "", None, "b", "hot2", "zz", "q", "r"]
    return [(i, rng.choice(names), "w " * rng.choice([0, 1, 5, 30, 60]), "x", 0) for i in range(n)]


def test_targets_and_taken_words(spark, monkeypatch):
    monkeypatch.setattr("quarry.llm.mixing.BUCKET", 100)
    rows = made_up(4000) + [(-1, "hot", None, "x", 0), (-2, None, " \t\n", "x", 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = [r.asDict() for r in mix_sources(df).collect()]
    assert len(found) == len(rows)
    source = {r[0]: r[1] for r in rows}
    sizes = {s: sum((r[2] or "").count("w") for r in rows if r[1] == s) for s in set(source.values())}
    expected = targets_by_hand(sizes, (5, 2, 1), 1.5, 2)
    for r in found:
        name = source[r["doc_id"]]
        assert r["source_size"] == sizes[name] and abs(r["target"] - expected[name]) < 1e-6 * sizes[name]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    for name in sizes:
        assert abs(sum(r["taken"] for r in found if source[r["doc_id"]] == name) - expected[name]) <= 200
    total = sum(r["taken"] for r in found)
    assert 1.5 * sum(sizes.values()) - 61 < total <= 1.5 * sum(sizes.values())
    again = [r.asDict() for r in mix_sources(df.repartition(3)).collect()]
    assert sorted(found, key=lambda r: r["doc_id"]) == sorted(again, key=lambda r: r["doc_id"])


def test_few_sources_meet_their_limit(spark):
    sized = spark.createDataFrame([("a", 10), ("b", 1000), (None, 30)], "source string, size long")
    found = {r["source"]: r["target"] for r in source_targets(sized, (5, 2, 1), 1.5, 2).collect()}
    assert found == {"a": 20.0, None: 60.0, "b": 1480.0}


def test_empty_blank_and_single_tables(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    blank = mix_sources(spark.createDataFrame([(1, "a", None, "", 0), (None, None, "", "", 0)], SCHEMA)).collect()
    assert [(r["size"], r["taken"]) for r in blank] == [(0, 0), (0, 0)]
    one = mix_sources(spark.createDataFrame([(1, "a", "b c", "", 0)], SCHEMA)).collect()
    assert [(r["target"], r["taken"]) for r in one] == [(3.0, 2)]


def test_documents_are_repeated(spark):
    df = spark.createDataFrame(made_up(300) + [(None, "a", "w", "x", 0), (7, "a", "w", "x", 0)], SCHEMA)
    mix = mix_sources(df)
    mixed = mixed_documents(df, mix)
    assert mixed.columns == df.columns
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    for r in mix.groupBy("doc_id").agg(F.max("copies").alias("copies"), F.count("*").alias("n")).collect():
        assert counts.get(r["doc_id"], 0) == r["copies"] * r["n"]
