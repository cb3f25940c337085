import random
from collections import Counter

from quarry.llm.order_minhash import K, add_fingerprints, likeness, numbered_kmers


def test_kmers_are_numbered_by_occurrence():
    text = "abcdefghij" * 3 + "é"
    padded, seen, expected = "\0" * (K - 1) + text, Counter(), []
    for i in range(len(text)):
        kmer = padded[i:i + K]
        expected.append((kmer, seen[kmer]))
        seen[kmer] += 1
    hashes = numbered_kmers(text).tolist()
    assert len(set(hashes)) == len(set(expected)) == len(text)
    assert hashes[:10] == numbered_kmers("abcdefghij").tolist()


def test_likeness_follows_edits_and_order(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(4000)]
    base = " ".join(words[:800])
    edits = {"equal": base, "end": " ".join(words[:700] + words[900:1000]), "half": " ".join(words[:400] + words[1000:1400]),
             "moved": " ".join(words[400:800] + words[:400]), "other": " ".join(words[2000:2800]), "long": " ".join(words * 3)}
    rows = [(name, base, text) for name, text in edits.items()]
    rows += [("empties", "", None), ("blank", "", "a"), ("one", "a", "a"), ("two", "ab", "ab")]
    df = add_fingerprints(spark.createDataFrame(rows, "fa string, a string, b string").withColumnRenamed("fa", "name"), {"a": "fa", "b": "fb"})
    near = {r[0]: r[1] for r in df.select("name", likeness("fa", "fb")).collect()}
    assert near["equal"] == near["empties"] == near["one"] == near["two"] == 1 and near["other"] == near["blank"] == 0
    assert near["equal"] > near["end"] > near["half"] > 0.05
    assert near["moved"] < 0.75  # the same k-mers, but in another order


def test_empty_table(spark):
    df = add_fingerprints(spark.createDataFrame([], "text string, n int"), {"text": "n"})
    assert df.columns == ["n"] and df.collect() == []
