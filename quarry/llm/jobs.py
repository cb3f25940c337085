"""Jobs over the landed text, web page and vector tables: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import encode_documents
from quarry.llm.collocations import mine_collocations
from quarry.llm.languages import fit_languages, identify_languages
from quarry.llm.licenses import scan_licenses
from quarry.llm.mixing import mix_sources
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.personal_data import find_personal_data
from quarry.llm.token_counts import count_tokens, read_pieces, zipf_scores
from quarry.llm.urls import judge_urls
from quarry.llm.vector_search import top_k, whole_numbers
from quarry.llm.warc import payload_digest, read_warc, write_warc
from quarry.tables import read_table
from quarry.workspace import shared_root

#: Sites whose pages are taken or left out, by language folder.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def encode_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and digests of every document's BPE tokens and of their decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def identify_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def top_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", whole_numbers("embedding").alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def count_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    scores = zipf_scores(read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    return count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), scores)


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    path = f"{shared_root(spark)}/warc-{uuid.uuid4().hex}"
    write_warc(read_table(spark, data_dir, "pages"), path)
    page_id = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    responses = (read_warc(spark, path, ["record_type", "record_id", "payload"]).where("record_type = 'response'")
                 .select(page_id("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
                         payload_digest(F.col("payload")).alias("payload_digest"), "record_type", F.lit(None).cast("long").alias("refers_to")))
    revisits = (read_warc(spark, path, ["record_type", "record_id", "payload_length", "payload_digest", "refers_to"]).where("record_type = 'revisit'")
                .select(page_id("record_id"), "payload_length", F.substring_index("payload_digest", ":", -1), "record_type", page_id("refers_to")))
    return responses.union(revisits)


def judge_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict", "ratio")


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix of 1.5 times the corpus, with sources weighted 5, 2 and 1 in turn."""
    return mix_sources(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def scan_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail and network addresses, card and phone numbers of every document, and all spans of personal data."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = ("email", "ip", "card", "phone")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[of_kind(k) for k in kinds],
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*kinds))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return mine_collocations(read_table(spark, data_dir, "documents"))
