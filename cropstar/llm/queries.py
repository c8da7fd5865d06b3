"""Queries that run each corpus operator on its full input table in a data directory (see ``tables``)."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size

from cropstar.llm.decontamination import find_passages, flag_contaminated
from cropstar.llm.embedding_dedup import group_similar_vectors
from cropstar.llm.licences import (
    find_licences,
    load_known_licences,
    licences_per_document,
)
from cropstar.llm.main_text import extract_main_text, labelled_pages, train_block_tree
from cropstar.llm.minhash_dedup import group_near_duplicates
from cropstar.llm.packing import pack
from cropstar.llm.pseudonyms import pseudonymize
from cropstar.llm.quality import score_quality, train_classifier
from cropstar.llm.settings import pseudonym_key, tokenizer_file
from cropstar.llm.tables import read_table
from cropstar.llm.tokens import tokenize_to_pieces
from cropstar.llm.toxicity import score_toxicity, train_toxicity
from cropstar.llm.url_filter import ALLOW, BLOCK, apply_url_rules

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    pages = extract_main_text(
        read_table(spark, data_dir, "pages"), train_block_tree(labelled_pages(spark))
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to at most 20% of an item's words."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(
        docs, find_passages(docs, read_table(spark, data_dir, "benchmark"))
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence texts and notices in each document and report how restrictive they are."""
    docs = read_table(spark, data_dir, "documents")
    return licences_per_document(docs, find_licences(docs, load_known_licences(spark)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality. Documents have no URL, so ``source`` is used as the host and ``lang`` as the path."""
    docs = read_table(spark, data_dir, "documents")
    classifier = train_classifier(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, classifier, host=col("source"), path=col("lang"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), names=["host", "path", "verdict"])
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9 and the resulting duplicate group."""
    return group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using four-word shingles and similarity >= 0.8."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, similarity=0.8
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of 20% of the ids for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed 2,048-token sequences, with a checksum instead of token ids."""
    pieces = tokenize_to_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_file()
    )
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")).pieces


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the spans of its pseudonyms."""
    docs = pseudonymize(read_table(spark, data_dir, "documents"), pseudonym_key(spark))
    return docs.select(
        "doc_id", "text", size("pseudonyms").alias("n_pseudonyms"), "pseudonyms"
    )
