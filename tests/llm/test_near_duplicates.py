import random
import re

import numpy as np
import pyarrow as pa

from quarry.llm.components import connected_components
from quarry.llm.near_duplicates import _with_sets, banding, near_duplicates, without_near_duplicates
from quarry.llm.words import shingle_set, word_hashes


def brute_force(rows, size, percent):
    """Smallest id reachable over all pairs of shingle sets that are alike enough."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(size, len(words))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def made_up_documents():
    """Invented texts with exact copies, chains of edited copies and short or blank ones."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randint(20, 120))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 9)):
            base = list(base)
            base[rng.randrange(len(base))] = rng.choice(vocabulary)
            texts.append("\n".join(base).upper())
    texts += ["", None, " \t ", "one", "One", "one two", "é É", "É é", "two\x0bone", texts[0], texts[0]]
    return list(enumerate(texts, start=3))


def test_groups_equal_all_pairs(spark, monkeypatch):
    rows = made_up_documents()
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string")
    for block in (600_000, 4_000):  # whole groups, then groups split into blocks
        monkeypatch.setattr("quarry.llm.near_duplicates.BLOCK", block)
        found = {r[0]: tuple(r)[1:] for r in near_duplicates(df, 3, 85).collect()}
        assert found == brute_force(rows, 3, 85)


def test_empty_table_and_missing_or_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (1, "a b c d e f"), (4, "x y"), (4, "z"), (5, "z")]
    found = sorted(map(tuple, near_duplicates(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert found == [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), (4, 1, 4, True), (4, 1, 4, True), (5, 1, 4, False),
                     (None, 2, None, True)]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(5, 5), (80, 70), (None, 3)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 1) for i in range(2, 61)} | {(80, 70)}


def test_hashes_of_long_texts_do_not_depend_on_parts():
    text = "alpha beta " * 200_000
    hashes = word_hashes(text)
    assert len(hashes) == 400_000 and len(set(hashes.tolist())) == 2
    assert len(shingle_set(text, 3)) == 2


def test_banding_misses_one_pair_in_a_million():
    assert banding(85) == (8, 44)
    for percent in (30, 50, 80, 95, 100):
        rows, bands = banding(percent)
        assert (1 - (min(percent, 99.9) / 100) ** rows) ** bands <= 1.01e-6 and rows * bands <= 360


def test_signatures_tell_long_texts_apart():
    rows = [{"doc_id": n, "candidate": 0, "blocks": 1, "text": " ".join(f"{kind}{i}" for i in range(5000))} for n, kind in enumerate("ab")]
    found = [r for batch in _with_sets(5, 352)(iter([pa.RecordBatch.from_pylist(rows)])) for r in batch.to_pylist()]
    one, other = (np.frombuffer(r["signature"], np.uint8) for r in found)
    assert (one == other).mean() < 0.05


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [("x", 3, text), ("x", 2, text + " more"), ("x", 2, text + " more"), ("y", 9, "other"), ("y", None, text), ("z", 10, None)]
    kept = without_near_duplicates(spark.createDataFrame(rows, "source string, doc_id long, text string"))
    assert kept.columns == ["source", "doc_id", "text"]
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 2, 9, 10]
