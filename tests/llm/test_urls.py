import math
import random
from collections import Counter

from pyspark.sql import functions as F

from quarry.llm.urls import ALPHABET, fit_ratio, judge_urls, longest_ngram, ratios

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def test_hosts_paths_and_rules(spark):
    cases = {  # invented URLs
        "http://a.com/x?q#f": ("a.com", "/x", "com/"), "HTTP://WWW.Example.COM/en/1": ("www.example.com", "/en/1", "www.example.com/en/"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/"), "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://com/": ("com", "/", "com/"), "http://a.com": ("a.com", "", None), "http://a.com?x=/": ("a.com", "", None),
        "x://y.net/es/://b.com/": ("y.net", "/es/://b.com/", "net/es/"), "http://b.net/ES/": ("b.net", "/ES/", None), "a.com/x": ("", "", None),
        "://\n.net/fr/\nz": ("\n.net", "/fr/\nz", "net/fr/"), "": ("", "", None), None: ("", "", None), "http://É.net/fr/": ("É.net", "/fr/", "net/fr/")}
    df = spark.createDataFrame([(u, 1) for u in cases], "url string, rule int")
    found = {r["url"]: r for r in judge_urls(df, RULES).collect()}
    assert {u: (r["host"], r["path"], r["rule"]) for u, r in found.items()} == cases
    assert all(r["verdict"] == dict((p, v) for v, p in RULES)[r["rule"]] for r in found.values() if r["rule"])
    assert found[None]["verdict"] == found[""]["verdict"] == "allow"


def test_unruled_urls_follow_the_models(spark):
    rng = random.Random(6)
    name = lambda letters: "".join(rng.choices(letters, k=8))
    good, bad = "aeioulmnr", "xzqkw0123"  # made-up names of accepted and rejected sites
    rows = [(f"http://{name(good)}.com/{name(good)}",) for _ in range(200)] + [(f"http://{name(bad)}.net/fr/{name(bad)}",) for _ in range(200)]
    rows += [(f"http://{name(good)}.org/{name(good)}",) for _ in range(50)] + [(f"http://{name(bad)}.org/{name(bad)}",) for _ in range(50)]
    found = judge_urls(spark.createDataFrame(rows + rows[:3], "url string"), RULES).where("rule is null").collect()
    right = sum((r["verdict"] == "allow") == (r["host"][0] in good) for r in found)
    assert len(found) == 100 and right >= 95
    long = "http://" + name(bad) + ".org/" + name(bad) * 20_000
    judged = judge_urls(spark.createDataFrame([*rows, (long,), (long,)], "url string"), RULES).where(F.length("url") > 1000).collect()
    assert [r["verdict"] for r in judged] == ["block", "block"]


def test_ratio_equals_direct_smoothing(spark):
    labelled = [("ab", "allow"), ("abb", "allow"), ("ba", "block"), ("bab", "block")]
    model = fit_ratio(spark.createDataFrame(labelled, "url string, verdict string"), 3)
    texts = {v: ["^^" + u for u, w in labelled if w == v] for v in ("allow", "block")}

    def probability(verdict, ngram):
        if not ngram:
            return 1 / len(ALPHABET)
        n = len(ngram)
        seen = Counter(t[i - n + 1:i + 1] for t in texts[verdict] for i in range(2, len(t)))
        context = {g: c for g, c in seen.items() if g[:-1] == ngram[:-1]}
        kinds = max(1, len(context))
        return (seen[ngram] + kinds * probability(verdict, ngram[1:])) / (sum(context.values()) + kinds)

    for r in model.collect():
        assert math.isclose(r["ratio"], math.log(probability("allow", r["ngram"]) / probability("block", r["ngram"])), abs_tol=1e-9)
    mean = ratios(spark.createDataFrame([("abz",)], "url string"), model, 3, "url").first()["ratio"]
    known = {r["ngram"]: r["ratio"] for r in model.collect()}
    assert math.isclose(mean, (known["^^a"] + known["^ab"] + 0) / 3)


def test_contexts_grow_with_the_labelled_text():
    assert [longest_ngram(10 ** n) for n in (0, 3, 4, 7, 12)] == [3, 3, 4, 7, 12]


def test_without_rows_or_rules(spark):
    df = spark.createDataFrame([("http://a.org/",)], "url string")
    assert [(r["rule"], r["verdict"]) for r in judge_urls(df, []).collect()] == [(None, "allow")]
    assert judge_urls(df.where("false"), RULES).collect() == []
