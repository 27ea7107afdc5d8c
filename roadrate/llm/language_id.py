"""Word-based language identification with backoff to progressively shorter character n-grams for unknown words.

Implements Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification" (2016).

The model is a table of every word and n-gram in the training corpus, so it grows with the corpus. Tasks score
the most frequent words from a bounded local copy; only the remaining words are shuffled to join the full table.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrate.llm.frames import join_decisions, pack_row, unpack_row
from roadrate.llm.text import apply_text_udf, sanitize_text
from roadrate.llm.vectors import as_matrix
from roadrate.operators.ordering import add_running_totals
from roadrate.operators.skew import join_lookup
from roadrate.session import materialize, release_materialized, pickle_module_by_value

pickle_module_by_value(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

# This pattern behaves the same in Spark and Python.
WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"

_WHOLE_WORD_ORDER = 0
_MAX_COMMON_WORD_LENGTH = 64
_WORD_BATCH_SIZE = 10_000
# Gains are stored as fixed-point integers so that sums don't depend on summation order.
_GAIN_SCALE = 1_000_000


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for fitting a language identification model.

    Unknown words are scored by n-grams of up to `longest_gram` characters. Features unseen in a language get
    a relative frequency of 10^-`penalty` or a tenth of the lowest possible frequency, whichever is smaller.
    `common_gains` caps the size (words times languages) of each task's local lookup and doesn't affect results.
    """

    longest_gram: int = 5
    penalty: float = 7.0
    common_gains: int = 600_000


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    `entries` has the columns `order` (0 for words), `feature` and `gains`; `common_words` caches the most frequent
    words. For each of the `languages`, the gain is the feature's log frequency minus that of an unseen feature.
    """

    languages: tuple[str, ...]
    entries: DataFrame
    common_words: pa.Table
    longest_gram: int

    def of_orders(self, *orders: int) -> DataFrame:
        return self.entries.filter(F.col("order").isin(*orders)).select(
            "order", "feature", "gains"
        )

    def per_language(self, agg_func: Callable[[Column], Column]) -> Column:
        """Aggregate a group's `gains` element-wise, returning one value per language."""
        return F.array(
            [agg_func(F.col("gains")[i]) for i in range(len(self.languages))]
        )


def fit_language_model(
    docs_df: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    text: str = "text",
    lang_column: str = "lang",
) -> LanguageModel:
    """Fit a model from per-language word and n-gram counts and materialize it, unpruned, in scratch storage.

    Rows with a null text or language are ignored. Raises ValueError for more than `MAX_LANGUAGES` languages.
    """
    tokens_df = docs_df.filter(F.col(lang_column).isNotNull()).select(
        F.col(lang_column).cast("string").alias("lang"),
        F.lit(_WHOLE_WORD_ORDER).alias("order"),
        F.explode(F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)).alias(
            "feature"
        ),
    )
    word_counts_df = materialize(tokens_df.groupBy("lang", "order", "feature").count())
    languages = tuple(
        sorted(
            row["lang"]
            for row in word_counts_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {lang_column!r} names more than {MAX_LANGUAGES} languages."
        )
    ngram_counts_df = materialize(_count_ngrams(word_counts_df, settings.longest_gram))
    entries_df = _build_model_entries(
        word_counts_df.unionByName(ngram_counts_df), languages, settings.penalty
    )
    release_materialized(word_counts_df, ngram_counts_df)
    common_words = _most_frequent_words(
        entries_df, settings.common_gains // max(len(languages), 1)
    )
    return LanguageModel(languages, entries_df, common_words, settings.longest_gram)


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the language with the best mean word score, and `score`, its normalized per-word likelihood.

    The result is `und` with score 0 if the text is null or has no letters, or if the model is empty.
    Ties go to the language that sorts first. Texts are never truncated. Rows are scored independently,
    so duplicates get the same result. Empty input returns an empty DataFrame.
    """
    packed_df = pack_row(docs_df, digest=F.unhex(F.md5(sanitize_text(text))))
    if not model.languages:
        return unpack_row(packed_df, lang_pred=F.lit(UNDETERMINED), score=F.lit(0.0))

    scorer_factory = partial(
        _CommonWordScorer, model.common_words, len(model.languages)
    )
    common_scores = apply_text_udf(
        scorer_factory,
        F.col("row")[text],
        "n_words bigint, gains array<bigint>, others array<string>",
    )
    row_id = F.monotonically_increasing_id().alias("serial")
    scored_df = materialize(
        packed_df.select("digest", common_scores.alias("scored")).select(
            row_id, "digest", "scored.*"
        )
    )

    word_gains_df = materialize(
        _compute_word_gains(
            scored_df.select("serial", F.explode("others").alias("feature")), model
        )
    )
    unknown_df = word_gains_df.filter(F.isnotnull("unknown"))
    # Most unknown words match a top-order n-gram, so generate the lower orders only for the rest.
    top_order_gains_df = materialize(
        _compute_ngram_gains(unknown_df, model, [model.longest_gram])
    )
    unmatched_df = join_decisions(
        unknown_df, top_order_gains_df.select("key"), "key", "left_anti"
    )
    backoff_gains_df = _compute_ngram_gains(
        unmatched_df, model, range(1, max(model.longest_gram, 2))
    )

    gains_df = (
        word_gains_df.select("serial", "key", "gains")
        .union(top_order_gains_df)
        .union(backoff_gains_df)
        .dropna()
    )
    totals_df = (
        scored_df.unionByName(gains_df, allowMissingColumns=True)
        .groupBy("serial")
        .agg(
            *[F.max(name).alias(name) for name in ("digest", "n_words")],
            model.per_language(F.sum).alias("gains"),
        )
    )
    predictions_df = materialize(
        _select_best_language(totals_df, model.languages).dropDuplicates(["digest"])
    )
    release_materialized(scored_df, word_gains_df, top_order_gains_df)
    return unpack_row(
        join_decisions(packed_df, predictions_df, "digest"),
        lang_pred=F.col("lang_pred"),
        score=F.col("score"),
    )


class _CommonWordScorer:
    """Score a text locally, returning its word count, the summed gains of common words, and the remaining words."""

    def __init__(self, common_words: pa.Table, n_languages: int):
        self.word = regex.compile(WORD_PATTERN)
        self.rows = {
            word: i for i, word in enumerate(common_words["feature"].to_pylist())
        }
        self.gains = as_matrix(common_words["gains"], n_languages)

    def __call__(self, text: str) -> tuple[int, list[int], list[str]]:
        words = self.word.findall(text.lower())
        vocab_idx = np.fromiter(
            map(self.rows.get, words, repeat(-1)), np.intp, len(words)
        )
        common_idx = vocab_idx[vocab_idx >= 0]
        totals = np.zeros(self.gains.shape[1], np.int64)
        for start in range(0, len(common_idx), _WORD_BATCH_SIZE):
            totals += self.gains.take(
                common_idx[start : start + _WORD_BATCH_SIZE], axis=0
            ).sum(axis=0)
        return (
            len(words),
            totals.tolist(),
            [words[i] for i in np.flatnonzero(vocab_idx < 0).tolist()],
        )


def _compute_word_gains(words_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return, per text, one row of summed `gains` for known words and one row per `unknown` word with its count."""
    joined_df = join_decisions(
        words_df, model.of_orders(_WHOLE_WORD_ORDER), "feature", "left"
    )
    grouped = joined_df.groupBy(
        "serial", F.when(F.isnull("gains"), F.col("feature")).alias("unknown")
    )
    totals_df = grouped.agg(
        F.count("*").alias("uses"), model.per_language(F.sum).alias("gains")
    )
    return totals_df.withColumn("key", F.monotonically_increasing_id())


def _compute_ngram_gains(
    words_df: DataFrame, model: LanguageModel, orders: Sequence[int]
) -> DataFrame:
    """Score each unknown word as the mean `gains` of its longest known n-grams times its occurrence count.

    Words with no known n-grams are omitted. N-gram rows carry the word's `key` instead of the word itself,
    which may be as long as an entire text.
    """
    ngrams = F.concat(*[_char_windows("unknown", order, order) for order in orders])
    ngrams_df = words_df.select(
        "serial", "key", "uses", F.explode(ngrams).alias("feature")
    )
    weighted_gains = model.per_language(
        lambda gain: F.col("uses") * F.floor(F.avg(gain))
    ).alias("gains")
    matched_df = (
        join_decisions(ngrams_df, model.of_orders(*orders), "feature")
        .groupBy("serial", "key", "uses", "order")
        .agg(weighted_gains)
    )
    return matched_df.groupBy("serial", "key").agg(
        F.max_by("gains", "order").alias("gains")
    )


def _select_best_language(
    totals_df: DataFrame, languages: tuple[str, ...]
) -> DataFrame:
    gains = F.col("gains")
    max_gain = F.col("best")
    n_words = F.col("n_words")
    best_language = F.get(
        F.lit(list(languages)), F.array_position(gains, max_gain).cast("int") - 1
    )
    normalizer = F.aggregate(
        gains,
        F.lit(0.0),
        lambda acc, gain: acc + 10 ** ((gain - max_gain) / n_words / _GAIN_SCALE),
    )
    return totals_df.withColumn("best", F.array_max(gains)).select(
        "digest",
        F.when(n_words > 0, best_language).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(n_words > 0, 1 / normalizer).otherwise(0.0).alias("score"),
    )


def _char_windows(word_column: str, min_length: int, max_length: int) -> Column:
    """Extract the longest substring within the length bounds at each position of the space-padded word."""
    padded = F.concat(F.lit(" "), word_column, F.lit(" "))
    return F.regexp_extract_all(
        padded, F.lit(f"(?=(.{{{min_length},{max_length}}}))."), 1
    )


def _count_ngrams(word_counts_df: DataFrame, max_order: int) -> DataFrame:
    """Count n-grams by processing each distinct space-padded word once, weighted by the word's count."""
    char_window = F.explode(_char_windows("feature", 1, max_order))
    windows_df = (
        word_counts_df.select("lang", "count", char_window.alias("stem"))
        .groupBy("lang", "stem")
        .agg(F.sum("count").alias("n"))
    )
    exploded_df = windows_df.withColumn(
        "order", F.explode(F.sequence(F.lit(1), F.length("stem")))
    )
    ngrams_df = exploded_df.withColumn("feature", F.left("stem", "order")).filter(
        F.col("feature") != " "
    )
    return ngrams_df.groupBy("lang", "order", "feature").agg(F.sum("n").alias("count"))


def _build_model_entries(
    counts_df: DataFrame, languages: tuple[str, ...], penalty: float
) -> DataFrame:
    """Build one row per feature with its total `count` across languages and its per-language `gains`."""
    totals_df = materialize(
        counts_df.groupBy("lang", "order").agg(F.sum("count").alias("total"))
    )
    n_groups, max_total = totals_df.agg(F.count("*"), F.max("total")).first()
    gain = max(penalty, math.log10(max_total or 1) + 1) + F.log10(
        F.col("count") / F.col("total")
    )
    joined_df = join_lookup(
        counts_df, totals_df, ["lang", "order"], "inner", max_rows=n_groups
    )
    gains = F.array(
        [
            F.max(F.when(F.col("lang") == lang, F.col("gain")).otherwise(0))
            for lang in languages
        ]
    )
    entries_df = materialize(
        joined_df.withColumn("gain", F.floor(gain * _GAIN_SCALE))
        .groupBy("order", "feature")
        .agg(F.sum("count").alias("count"), gains.cast("array<bigint>").alias("gains"))
    )
    release_materialized(totals_df)
    return entries_df


def _most_frequent_words(entries_df: DataFrame, max_words: int) -> pa.Table:
    """Collect up to `max_words` top words, taking the cutoff from a count histogram to avoid a vocabulary sort."""
    words_df = entries_df.filter(
        (F.col("order") == _WHOLE_WORD_ORDER)
        & (F.length("feature") <= _MAX_COMMON_WORD_LENGTH)
    )
    histogram_df = add_running_totals(
        words_df.groupBy("count").agg(F.count("*").alias("words")),
        [F.desc("count")],
        ["words"],
    )
    cutoff = (
        histogram_df.filter(F.col("cum_words") > max_words)
        .agg(F.max("count"))
        .first()[0]
        or 0
    )
    return words_df.filter(F.col("count") > cutoff).select("feature", "gains").toArrow()
