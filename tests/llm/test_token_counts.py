import os
import random
from functools import lru_cache

from quarry.llm.token_counts import count_tokens, count_words, read_pieces, zipf_scores


def best_split(word, scores, byte_score):
    """Try every split of a word; returns (score, -pieces)."""
    @lru_cache(None)
    def best(end):
        if not end:
            return 0.0, 0
        found = [(best(i)[0] + scores[word[i:end]], best(i)[1] - 1) for i in range(end) if word[i:end] in scores]
        if word[end - 1] not in scores:
            size = len(word[end - 1].encode())
            found.append((best(end - 1)[0] + size * byte_score, best(end - 1)[1] - size))
        return max(found)
    return best(len(word))


def test_counts_equal_trying_every_split():
    rng = random.Random(4)
    scores = zipf_scores(["a", "b", "ab", "ba", "aab", "bbb", "c", "abc", "é"])
    words = {"".join(rng.choices("abcéü漢", k=rng.randint(1, 12))) for _ in range(3000)}
    assert dict(count_words(words, scores, 3, -9.0)) == {w: -best_split(w, scores, -9.0)[1] for w in words}
    assert dict(count_words(["aaa"], {"a": -1.0, "aa": -2.0}, 2, -9.0)) == {"aaa": 2}


def test_documents(spark):
    scores = zipf_scores(read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (4, "the cat", "x"), (5, "the  cat\nthe", "x"), (5, "q" * 20_000, "x"), (None, "\U0001F9FF", "x")]
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), scores)
    assert found.columns == ["doc_id", "n_words", "n_tokens"]
    result = [tuple(r) for r in found.collect()]
    the, cat = (-best_split(w, scores, min(scores.values()))[1] for w in ("▁the", "▁cat"))
    assert the == 1 and result[:5] == [(1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 2, 1 + cat), (5, 3, 2 + cat)]
    assert 0 < result[5][2] <= 20_001 and result[6][2] == 5
    assert count_tokens(spark.createDataFrame([], "text string"), scores).collect() == []
