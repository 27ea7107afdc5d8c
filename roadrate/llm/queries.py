"""Queries that run the corpus operators with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrate.llm.embedding_dedup import cluster_embeddings
from roadrate.llm.language_id import fit_language_model, identify_languages
from roadrate.llm.line_dedup import remove_repeated_runs
from roadrate.llm.mixing import sample_copy_counts, assign_cyclic_weights
from roadrate.llm.piece_model import read_piece_model
from roadrate.llm.pieces import encode_texts
from roadrate.llm.sharding import assign_shards
from roadrate.llm.simhash import cluster_near_duplicates
from roadrate.llm.text import word_count
from roadrate.llm.top_k_search import top_k
from roadrate.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from roadrate.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULE_SCHEMA,
    GraphSettings,
    classify_urls,
)
from roadrate.llm.vectors import quantize
from roadrate.session import create_local_df, materialize

TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
PIECE_MODEL_FILE = "piece_bpe_32k.model"
RECORD_OVERHEAD_BYTES = 16

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
# Hostname keywords for gambling, adult, drug and advertising sites. Matching hosts seed distrust propagation.
BLOCKED_HOST_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "ads",
    "spam",
)


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet: `documents`, `labels`, `embeddings` or `pages`."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity lexicon on two thirds of the labels, holding out the rest for evaluation."""
    return fit_toxicity(docs, labels.filter(~_in_fold(1, of=3)))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's `token_ids`, token count, and SHA-256 digests of the ids and the decoded text.

    The model is loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
    """
    model = read_piece_model(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    return encode_texts(docs.select("doc_id", "text"), model, decode=True).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_matches",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    sampled = sample_copy_counts(
        doc_sizes, assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS), F.col("size")
    )
    sampled_words = F.col("size") * F.col("copies")
    return sampled.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at a cosine similarity threshold of 0.9, its cluster, and whether to keep it."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines that reach three lines, 50 words or five documents, keeping the first occurrence."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_runs(docs).select("doc_id", "text", "n_lines", "n_removed")


def stratified_shards(
    spark: SparkSession, data_dir: str, shards: int = 40
) -> DataFrame:
    """Return each document's shard, slot, record size and checksum. Shards are balanced by row count."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(content).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return assign_shards(records, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict, matching rule, and host trust and distrust from the link graph."""
    pages = read_corpus_table(spark, data_dir, "pages")
    rules = create_local_df(spark, URL_RULES, RULE_SCHEMA)
    classified = classify_urls(
        pages, rules, GraphSettings(blocked_words=BLOCKED_HOST_WORDS)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top `k` other vectors by inner product for every 20th id. Vectors are quantized in steps of 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("impacts"))
    return top_k(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k, skip_own_id=True
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the ids and the decoded text."""
    return tokenize_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its cluster, linking at Hamming distance <= 3."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on four fifths of the documents and holding out the rest."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~_in_fold(0, of=5)))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "lang_pred", "score"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
