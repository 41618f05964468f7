"""Turn raw documents into token ids: filter by quality, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the output of the previous stage and the data directory. Every stage except the
last preserves the schema of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.corpus import read_corpus_table, resolve_tokenizer_path
from farebox.llm.decontamination import drop_contaminated
from farebox.llm.line_dedup import keep_unrepeated_lines
from farebox.llm.near_duplicates import drop_near_duplicates
from farebox.llm.quality import train_quality_model
from farebox.llm.queries import MIN_QUALITY, SENTENCEPIECE_MODEL_FILE
from farebox.llm.sentence_pieces import encode_pieces
from farebox.workspace import create_persistent_scratch_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``labels`` and drop the documents it rejects. Without labels, keep all rows.

    Each row is scored independently on its text, with null treated as empty. All columns are preserved.
    """
    return train_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).keep_good(docs, MIN_QUALITY)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line sequences, drop documents left empty, and recompute ``n_chars``.

    Rows with null or empty text or a null id pass through. Exact duplicate rows count as one document.
    """
    return keep_unrepeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Rows with no words or a null id are always kept. Duplicate rows are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item from the ``benchmark`` table.

    Rows with null or empty text are kept. Rows with a null or duplicate id are each checked on their own text.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens``, ``round_trip`` and ``ids``. Null or empty text has no ids."""
    encoded_df = encode_pieces(docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    return encoded_df.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "round_trip", "ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet on shared storage."""
    scratch_dir = create_persistent_scratch_dir(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_dir.keep(stage(spark, docs, sf_dir))
    return docs
