import hashlib
import random
from collections import defaultdict

import pytest

from quarry.llm.prefix_trie import id_digests, prefix_trie

COLUMNS = "conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256"


def plainly(rows, more=()):
    """Every beginning of every conversation, with its figures worked out from the definition."""
    turns = defaultdict(list)
    for conv_id in more:
        turns[conv_id]
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id, said in turns.items():
        path = tuple(t[2:] for t in sorted(said))
        ends[path].append(conv_id)
        for d in range(len(path) + 1):
            members[path[:d]].add(conv_id)
    out = []
    for node in members:
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children), len(leaves), saved, digest))
    return sorted(out, key=str)


def made_up(rng, conversations):
    """Invented chat turns from few texts, so that beginnings are shared."""
    rows = []
    for conv_id in range(-3, conversations):
        shared = [("system", "Be kind. é"), ("user", "hello")] if conv_id % 3 else []
        said = shared + [(rng.choice(["user", "assistant", None]), rng.choice(["a", "bb", "中文", "", None])) for _ in range(rng.randint(0, 4))]
        rows += [(conv_id, turn, role, text) for turn, (role, text) in enumerate(said)]
    return rows


@pytest.mark.parametrize("limit", [1, 5, 10_000])
def test_equals_plain_prefixes(spark, limit):
    rows = made_up(random.Random(limit), 70)
    rows += [(500 + n, None if t == 0 else t, "user", f"t{t}") for n in range(4) for t in range(20 + n % 2)]  # a long shared beginning
    rows += [(None, 0, "user", "x"), (600, None, None, None)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, depth int").repartition(4)
    ids = spark.createDataFrame([(700,), (701,), (1,), (None,)], "conv_id long")
    assert sorted(map(tuple, prefix_trie(df, ids, limit).selectExpr(COLUMNS.split(", ")).collect()), key=str) == plainly(rows, [700, 701])


def test_role_and_text_are_told_apart(spark):
    df = spark.createDataFrame([(1, 0, "ab", "c"), (2, 0, "a", "bc")], "conv_id long, turn long, role string, text string")
    assert prefix_trie(df).where("depth = 1").count() == 2


def test_no_conversations(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(df).collect() == []


def test_large_groups_are_digested_in_pieces(spark):
    ids = spark.range(-5, 35_000).selectExpr("id as conv_id", "if(id % 7 = 0, 7, 1) as first").repartition(6)
    wanted = {first: hashlib.sha256(",".join(str(i) for i in range(-5, 35_000) if (i % 7 == 0) == (first == 7)).encode()).hexdigest() for first in (1, 7)}
    assert {r["first"]: r["ends"] for r in id_digests(ids).collect()} == wanted
