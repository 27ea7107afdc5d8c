"""Corpus pipeline: toxicity filtering, line deduplication, near-duplicate removal, source mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrate.llm import queries
from roadrate.llm.frames import pack_row, unpack_row
from roadrate.llm.line_dedup import remove_repeated_runs
from roadrate.llm.mixing import mix_sources, assign_cyclic_weights
from roadrate.llm.simhash import drop_near_duplicates
from roadrate.llm.text import WORD_PATTERN, word_count
from roadrate.llm.toxicity import drop_toxic
from roadrate.session import materialize, release_materialized, scratch_scope


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out toxic documents using a lexicon trained on the `labels` table. Null and empty texts are kept."""
    model = queries.train_toxicity_model(
        docs, queries.read_corpus_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line sequences and drop documents that lose all their words. Unaffected rows pass through."""
    deduped_df = remove_repeated_runs(
        pack_row(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    )
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    return unpack_row(
        deduped_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN)),
        text=F.col("text"),
        n_chars=n_chars,
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Upsampled copies keep the original id."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS), word_count("text")
    )


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece token ids, with digests of the ids and of the decoded text."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("simhash_near_dedup", without_near_duplicates),
    ("source_mixing", mixed_to_weights),
    ("sentencepiece", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each output as Parquet in the shared scratch space.

    Once a stage's output is materialized, its input and intermediate tables are released.
    """
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    materialized_dfs = []
    for _, stage in STAGES:
        with scratch_scope() as retain:
            docs = materialize(stage(spark, docs, sf_dir))
            retain(docs)
        release_materialized(*materialized_dfs)
        materialized_dfs = [docs]
    return docs
