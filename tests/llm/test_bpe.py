import os
import random

import pytest
from tokenizers import Tokenizer

from quarry.llm.bpe import encode_documents, frequent_words
from quarry.llm.lexicon import Lexicon, build

# Invented texts with letters of many scripts, long words, special tokens and odd spaces.
TEXTS = [None, "", " \n\t", "The cat's  hat, isn't it?", "ÀÉÎ straße İstanbul ΣΟΦΟΣ ﬁ K", "é café", "你好 世界 １２３ ½ Ⅷ",
         "a<|endoftext|>b <|startoftext|>", "<|endoftext|>", "x" * 3000, "ab" * 50 + "!" * 77, "👩‍👩‍👧 ​  emoji\u0085end", "مرحبا हिन्दी ไทย",
         "in" * 30, "\x00\x01 ctrl \x1f", "don't we'LL I'M", "tail ", "'s't're", "a'sb 12'3",
         "".join(map(chr, range(1, 0x250))), " ".join(map(chr, range(1, 0x3000))), "a\x1cb\x1f \x85c\xa0d", "\u3000x\u2003y\u200bz"]


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("share", [50, 100_000])
def test_ids_and_decoded_text_equal_the_library(spark, file, share):
    rng = random.Random(3)
    alphabet = "abcdeghinorstuABC  ,.'éßñ0189-\n"
    texts = TEXTS + TEXTS[3:9] + ["".join(rng.choices(alphabet, k=rng.randint(1, 400))) for _ in range(300)]
    library = Tokenizer.from_file(file)
    df = spark.createDataFrame(list(enumerate(texts)), "token_ids int, text string").withColumnRenamed("token_ids", "n")
    found = {r["n"]: (r["token_ids"], r["decoded"]) for r in encode_documents(df, file, share).collect()}
    for n, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[n] == (ids, library.decode(ids, skip_special_tokens=False)), text


def test_frequent_words_are_short(spark):
    texts = ["the cat the " + "x" * 60, "你好世界" * 500, "é" * 31, "QUJD" * 300, None]  # invented texts, some without white space
    assert sorted(frequent_words(spark.createDataFrame([(t,) for t in texts], "text string"), 200_000)) == ["cat", "the", "x" * 60]


def test_empty_table(spark, file):
    df = spark.createDataFrame([], "text string, decoded int")
    found = encode_documents(df, file)
    assert found.columns == ["text", "token_ids", "decoded"] and found.collect() == []


def test_lexicon_holds_its_words_and_shares_endings(tmp_path):
    words = {f"{a}{b}ing": [len(a), n] for n, a in enumerate(["", "walk", "talk", "é"]) for b in ("", "s")} | {"a": [7], "walk": [1, 2, 3]}
    path = tmp_path / "words.bin"
    path.write_bytes(build(words.items()))
    lexicon = Lexicon(str(path))
    assert {w: lexicon.ids_of(n).tolist() for w, n in zip(words, lexicon.numbers(list(words)))} == words
    assert lexicon.numbers(["", "wal", "walks", "ings", "z", "ingé"]).tolist() == [-1] * 6
    assert len(lexicon.ends) < 20
    path.write_bytes(build([]))
    assert Lexicon(str(path)).numbers(["a", ""]).tolist() == [-1, -1]
