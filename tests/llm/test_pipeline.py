import corpus_pipeline
from quarry.llm.scratch import stored


def test_stages_keep_clean_documents(spark):
    """Invented documents: distinct texts, a copy, one without letters, null columns, repeated rows and an extra column."""
    texts = [" ".join(f"{'abcdefghij'[k % 10]}{'klmnopqrst'[(k * n + n) % 10]}x{chr(97 + n)}" for k in range(60)) for n in range(8)]
    rows = [(n, t, "en", f"s{n % 3}", len(t), "x") for n, t in enumerate(texts)]
    rows += [(20, texts[0].upper(), "en", "s1", 1, "x"), (21, "12 34", "en", "s1", 1, "x"), (22, None, None, None, None, None), rows[1], (None, "ab cd", None, None, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string")
    columns = docs.columns
    for (name, stage), expected in zip(corpus_pipeline.STAGES, [set(range(8)) | {20, None}, set(range(8)) | {None}, None, None], strict=True):
        docs = stored(stage(spark, docs, ""), "stage")
        if expected:
            assert {r["doc_id"] for r in docs.select("doc_id").collect()} == expected, name
        assert docs.columns == columns + ["token_ids", "decoded"] * (name == "encode")
    assert docs.count() and docs.where("size(token_ids) = 0").isEmpty()


def test_missing_labels_are_filled_in(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, "the dog and the cat", None), (4, "die katze und der hund", None), (5, "12", "en"), (6, "xyz", "und")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"]: r["lang"] for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1: "en", 2: "de", 3: "en", 4: "de", 6: "und"}


def test_documents_without_labels_stay(spark):
    rows = [(1, "some words", None, "s1", 10), (2, "12 😀", None, "s1", 4), (3, None, None, "s2", None), (4, "ж", None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == [rows[0], rows[3]]


def test_empty_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "stage")
    assert docs.count() == 0
