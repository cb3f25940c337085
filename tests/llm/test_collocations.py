import random
import re
from collections import Counter, defaultdict

from quarry.llm.collocations import chunks_of, mine_collocations

ODD = [("en", None), (None, None), ("en", ""), ("en", " \t ,.\n"), (None, "one two three four"), ("und", "one\ttwo  three FOUR")]


def plainly(docs, least, top, cover):
    """Count every phrase of every text, then score and drop them one by one."""
    counts, words_in = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            words_in[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    rows = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in frequent.items():
            inside = lambda q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
            if any(100 * f >= cover * a for q, f in frequent.items() if inside(q)):
                continue
            score, _, left, right = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, words_in[lang], -score))
    return sorted(rows)


def test_equals_plain_counts(spark):
    rng = random.Random(3)
    pool = "the of and a.b é in, new york city; state of the art ü\tx The! 中文 z" .split(" ")  # invented texts
    phrase = "new york city of the art and a state of mind that never ends in this long passage of many more words " * 3
    docs = [(rng.choice(["en", "de", None]), " ".join(rng.choices(pool, k=rng.randint(0, 400)))) for _ in range(60)]
    docs += [("en", phrase)] * 40 + ODD + [("fr", "the " * 30_000)]
    df = spark.createDataFrame([(lang, text, 1) for lang, text in docs], "lang string, text string, n int").repartition(5)
    for least, top in ((5, 40), (30, 2000)):
        assert sorted(map(tuple, mine_collocations(df, least, top).collect())) == plainly(docs, least, top, 80)


def test_chunks_hold_each_word_once():
    rng = random.Random(4)
    for size in (0, 1, 2, 3, 4, 50, 3000):
        text = " ".join(f"w{rng.randint(0, 99)}" for _ in range(size))
        found = []
        for chunk, shared in chunks_of(text):
            words = chunk.decode().split()
            found += words[: len(words) - shared]
        assert found == text.split()


def test_long_texts_are_cut_between_pieces():
    text = "some words in a piece, " * 100_000
    words = sum(len(re.findall(rb"[^ ,]+", chunk)) - shared for chunk, shared in chunks_of(text))
    assert words == 500_000


def test_nothing_frequent(spark):
    df = spark.createDataFrame(ODD, "lang string, text string")
    assert mine_collocations(df).collect() == [] and mine_collocations(df.limit(0)).collect() == []
