"""Predefined queries that run each operator with its default parameters on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.corpus import in_fold, read_corpus_table, resolve_tokenizer_path
from farebox.llm.decontamination import find_leaks
from farebox.llm.language_id import train_language_model
from farebox.llm.line_dedup import remove_repeated_lines
from farebox.llm.near_duplicates import group_near_duplicates
from farebox.llm.quality import train_quality_model
from farebox.llm.sentence_pieces import encode_pieces
from farebox.llm.token_shards import TokenDataset
from farebox.llm.top_k import top_inner_products
from farebox.workspace import new_output_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
MIN_QUALITY = 0.3


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels for a fifth of the documents are ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    )
    predicted_label = (F.col("score") >= MIN_QUALITY).cast("int")
    return model.score(docs).select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        "score",
        predicted_label.alias("predicted"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token shards with EOS id 1, then read back each one's offset, token count and CRC32."""
    dataset = TokenDataset(spark, new_output_path(spark, "tokens"))
    dataset.write(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        1,
    )
    return dataset.read().selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    encoded = encode_pieces(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir),
    )
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "round_trip", "ids"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for each embedding whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, number of matching benchmark items and best match."""
    docs = read_corpus_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    best_match = F.min(
        F.struct(-F.col("similarity"), "item_id", "similarity", "first_word")
    ).alias("best")
    leak_summary = docs.select("doc_id").join(
        leaks.groupBy("doc_id").agg(F.count("*").alias("items"), best_match),
        "doc_id",
        "left",
    )
    return leak_summary.selectExpr(
        "doc_id",
        "items IS NOT NULL AS contaminated",
        "coalesce(items, 0) AS n_items",
        "coalesce(best.similarity, 0) AS similarity",
        "best.item_id",
        "best.first_word",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing runs of lines that appear earlier in the corpus."""
    return remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""
