"""Named queries that run each corpus operator on full tables with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad

from swipewatch.llm import (
    exact_dedup,
    kneser_ney,
    language,
    mixing,
    packing,
    quality,
    search,
    simhash,
    token_counts,
    toxicity,
)
from swipewatch.llm.additive import AdditiveModel
from swipewatch.llm.labelled import in_fold
from swipewatch.llm.vocabulary import tokenizer_path
from swipewatch.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048
MIXTURE = mixing.MixtureConfig(weights=(3, 1, 2), budget=1.5, max_copies=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return the chunks with token ids and a CRC32."""
    chunks = packing.pack_documents(
        docs, tokenizer_path(TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    return chunks.select(
        *["doc_id", "start", "length", crc32("ids").alias("ids_crc32")],
        *["doc_tokens", "sequence_id", "offset", "ids"],
    )


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the document to keep."""
    groups = exact_dedup.find_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    docs = read_table(spark, data_dir, "documents")
    counts = token_counts.with_token_counts(
        docs, tokenizer_path(TOKENIZER), SEQUENCE_TOKENS
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(5, 0)
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    model = language.fit_language_classifier(docs.filter(~held_out))
    return language.with_language(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality classifier, holding out a third of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_quality_held_out())
    return quality.fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with :func:`quality_model`."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.with_quality(docs, quality_model(spark, data_dir))
    return scored.select("doc_id", _is_quality_held_out(), "score", "predicted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on four fifths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(5, 1)
    model = kneser_ney.fit_ngram_model(docs.filter(~held_out), order=3)
    return kneser_ney.with_ngram_scores(docs, model).select(
        *["doc_id", held_out, "n_tokens", "n_known"],
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        *["base_score", "score", "perplexity"],
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth embedding by quantized inner product."""
    vectors = search.quantize_vectors(
        read_table(spark, data_dir, "embeddings"), scale=256
    )
    return search.top_inner_products(vectors.filter(col("id") % 50 == 0), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix and its source's target."""
    sampled = mixing.sample_mixture(read_table(spark, data_dir, "documents"), MIXTURE)
    num_words = (col("size") * col("copies")).alias("taken")
    return sampled.select(
        "doc_id", "size", "source_size", "target", num_words, "source", "copies"
    )


def _is_held_out(num_folds: int, fold: int) -> Column:
    return in_fold("doc_id", num_folds, fold).alias("held_out")


def _is_quality_held_out() -> Column:
    return _is_held_out(3, 1)
