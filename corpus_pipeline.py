"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the input table directory (see
``cropstar.llm.tables``). All but the last return the ``documents`` columns and drop any others. Filters operate on
``doc_id``, so rows with the same ID are kept or dropped together, and rows with a null ID are always dropped. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, length, struct

from cropstar.llm.decontamination import find_passages
from cropstar.llm.minhash_dedup import group_near_duplicates
from cropstar.llm.packing import pack
from cropstar.llm.pseudonyms import pseudonymize
from cropstar.llm.quality import score_quality, train_classifier
from cropstar.llm.settings import pseudonym_key, tokenizer_file
from cropstar.llm.tables import COLUMNS, read_table
from cropstar.llm.tokens import tokenize_to_pieces
from cropstar.operators.skew import join_keys
from cropstar.storage import materialize, create_scratch_folder, scratch_scope

_DOCUMENT = COLUMNS["documents"]


def _filter_by_doc_ids(
    docs: DataFrame, doc_ids: DataFrame, how: str = "anti"
) -> DataFrame:
    """Filter documents by ID with an anti or semi join. Text is shuffled only if the ID set is too large."""
    valid_docs = docs.filter("doc_id IS NOT NULL").select(*_DOCUMENT)
    return join_keys(valid_docs, doc_ids.select("doc_id").distinct(), ["doc_id"], how)


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words and, if labels are available, those classified as low quality."""
    classifier = train_classifier(docs, read_table(spark, sf_dir, "labels"))
    return _filter_by_doc_ids(
        docs,
        score_quality(docs, classifier, col("source"), col("lang")).filter("NOT kept"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate group and all documents with no words, deduplicated to one row per ID."""
    groups = (
        group_near_duplicates(docs)
        .groupBy("doc_id")
        .agg(F.min("kept").alias("kept"), count("*").alias("rows"))
    )
    duplicate_ids = materialize(groups.filter("NOT kept OR rows > 1"), "duplicates")
    repeated_docs = _filter_by_doc_ids(docs, duplicate_ids.filter("kept"), "semi")
    deduplicated = (
        repeated_docs.groupBy("doc_id")
        .agg(F.min(struct(*_DOCUMENT)).alias("row"))
        .select("row.*")
    )
    return _filter_by_doc_ids(docs, duplicate_ids).unionByName(deduplicated)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return _filter_by_doc_ids(
        docs, find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize personal data and recompute ``n_chars`` (null for null text). No rows are dropped."""
    pseudonymized = pseudonymize(docs, pseudonym_key(spark))
    return pseudonymized.withColumn("n_chars", length("text").cast("long")).select(
        *_DOCUMENT
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its token ID chunks with checksums and positions in 2,048-token sequences."""
    return pack(
        tokenize_to_pieces(docs, tokenizer_file()).withColumn("ids_crc32", crc32("ids"))
    ).pieces


STAGES = [
    ("quality", drop_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is written to Parquet and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_dir = create_scratch_folder(spark, name)
        # Clean up each stage's intermediate data as soon as its output is written.
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_dir, mode="append")
        docs = spark.read.parquet(output_dir)
    return docs
