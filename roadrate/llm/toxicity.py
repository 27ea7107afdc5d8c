"""Score text toxicity using a lexicon learned from labels, fuzzy matching and context weighting."""

import math
import warnings
from bisect import bisect_left, bisect_right
from collections.abc import Mapping
from dataclasses import dataclass, field

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrate.functions.numbers import total
from roadrate.llm.frames import pack_row, unpack_row, with_struct_fields
from roadrate.llm.fuzzy_lexicon import FuzzyLexicon
from roadrate.llm.text import BoundedCache, apply_text_udf
from roadrate.operators.skew import join_lookup
from roadrate.session import materialize, release_materialized, pickle_module_by_value

pickle_module_by_value(__name__)

# Both patterns behave the same in Spark and Python. Words may contain symbols used as letter substitutes.
WORD_PATTERN = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*+(?:[@$*!][\p{L}\p{M}\p{N}]++)*+"
# Quotations can be any length but cannot span lines. Another opening mark restarts the match, keeping the search linear.
QUOTATION_PATTERN = (
    r'(?m)"[^"\n]*+"|“[^“”\n]*+”|„[^„“\n]*+“|«[^«»\n]*+»|‘[^‘’\n]*+’'
    r"|'(?<![\p{L}\p{N}]')[^'\n]*+'(?![\p{L}\p{N}])|^>[^\n]*"
)

# Cues for reported speech or word mentions, and for direct address, in English, German, French and Spanish.
REPORTING_CUES = frozenset(
    "said says wrote called calling quoted quote word term insult slur "
    "sagte schrieb nannte wort begriff beleidigung "
    "dit écrit traité mot terme insulte "
    "dijo escribió llamó palabra término insulto".split()
)
ADDRESSING_CUES = frozenset(
    "you your yourself dich dir dein bist tu toi vous tú eres usted".split()
)

_MAX_WORD_LENGTH = 64

# Pseudo-count of the prior used to smooth estimates based on few documents or words.
_PRIOR_WEIGHT = 2


@dataclass(frozen=True)
class LexiconSettings:
    """Settings for learning a lexicon.

    Training uses up to roughly `max_examples` labelled documents, sampled by a hash of the id. A term
    requires at least `min_precision` of its documents to be toxic. The model stores all such terms and all
    similarly spelled non-toxic words. It is copied to every task, so exceeding `warn_terms` or
    `warn_look_alikes` triggers a warning.
    """

    max_examples: int = 500_000
    min_precision: float = 0.8
    warn_terms: int = 20_000
    warn_look_alikes: int = 200_000


@dataclass(frozen=True)
class MatchSettings:
    """Settings for fuzzy matching and match weighting.

    A term allows one edit for each threshold in `edit_lengths` that its length reaches, and each edit
    multiplies its strength by at most `per_edit`. Inside a quotation, the strength is multiplied by `quoted`.
    Otherwise, `window` words on either side are checked for cues: direct address multiplies (1 - strength)
    by `addressed`, and failing that, reported speech multiplies the strength by `reported`.

    Longer texts have more spurious matches, so beyond `usual_words` words the odds of each match are scaled
    down in proportion to the length. Terms with a strength of at least `strong` cannot be diluted this way:
    a text scores at least as high as their exact or fuzzy matches do in its highest-scoring window of
    `usual_words` words.
    """

    edit_lengths: tuple[int, ...] = (5, 9)
    per_edit: float = 0.8
    window: int = 4
    quoted: float = 0.25
    reported: float = 0.4
    addressed: float = 0.5
    usual_words: int = 400
    strong: float = 0.9

    def allowed_edits(self, terms: Mapping[str, float]) -> dict[str, int]:
        return {term: bisect_right(self.edit_lengths, len(term)) for term in terms}


@dataclass(frozen=True)
class ToxicityModel:
    """Lowercase terms with strengths from 0 to 1, plus similarly spelled words to exclude from fuzzy matching.

    `per_edit` holds per-term edit multipliers, which are lower for terms that resemble many non-toxic words.
    """

    terms: Mapping[str, float]
    look_alikes: frozenset[str] = frozenset()
    per_edit: Mapping[str, float] = field(default_factory=dict)
    matching: MatchSettings = MatchSettings()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: LexiconSettings = LexiconSettings(),
    match_settings: MatchSettings = MatchSettings(),
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Learn a toxicity lexicon from the unquoted words of labelled documents in any language.

    Rows with a null id or without a label of 0 or 1 are ignored, and conflicting labels resolve to 1.
    If either class is missing, the lexicon is empty and every text scores 0.
    """
    sampled_labels = _sample_labels(
        labels.select(F.col(id_column).alias("id"), F.col(label).alias("toxic")),
        settings,
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    words = F.regexp_extract_all(
        F.regexp_replace(F.lower("text"), QUOTATION_PATTERN, " "),
        F.lit(WORD_PATTERN),
        0,
    )
    doc_words = join_lookup(
        texts, sampled_labels, "id", "inner", max_rows=sampled_labels.count()
    ).select("id", "toxic", F.explode(F.array_distinct(words)).alias("word"))
    word_counts = materialize(
        doc_words.groupBy("word")
        .agg(
            F.sum("toxic").alias("n_toxic"), F.sum(1 - F.col("toxic")).alias("n_clean")
        )
        .filter(F.length("word") <= _MAX_WORD_LENGTH)
    )
    terms = _learn_terms(doc_words.filter("toxic = 1"), word_counts, settings)
    look_alikes, per_edit = _analyze_term_neighbours(
        word_counts, terms, settings, match_settings
    )
    release_materialized(sampled_labels, word_counts)
    if len(terms) > settings.warn_terms or len(look_alikes) > settings.warn_look_alikes:
        size = f"{len(terms):,} terms and {len(look_alikes):,} look-alikes"
        warnings.warn(
            f"The toxicity model holds {size}; every task needs memory for all of them.",
            stacklevel=2,
        )
    return ToxicityModel(terms, look_alikes, per_edit, match_settings)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a `score` from 0 to 1, `n_matches`, and the sorted distinct `matched_words`.

    The score is the probability that at least one match is abusive. Only the strongest quoted or reported
    match contributes, so mentions do not accumulate. Null and empty texts score 0. Rows are scored
    independently, without a shuffle. Duplicate rows get the same score, and empty input gives empty output.
    """
    result_schema = "score double, n_matches int, matched_words array<string>"
    return with_struct_fields(
        docs, apply_text_udf(lambda: TextScorer(model), text, result_schema)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text: str = "text"
) -> DataFrame:
    """Return the original rows whose `score_toxicity` score is below `threshold`."""
    return unpack_row(
        score_toxicity(pack_row(docs, text=F.col(text)), model).filter(
            F.col("score") < threshold
        )
    )


class TextScorer:
    """Callable that returns the toxicity score, match count and matched words for a single text."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.word = regex.compile(WORD_PATTERN)
        self.quotation = regex.compile(QUOTATION_PATTERN)
        lexicon = FuzzyLexicon(model.matching.allowed_edits(model.terms))
        self.matches = BoundedCache(
            lambda word: None if word in model.look_alikes else lexicon.nearest(word)
        )

    def __call__(self, text: str) -> tuple[float, int, list[str]]:
        text = text.lower()
        words = self.word.findall(text)
        if not any(map(self.matches.__getitem__, words)):
            return 0.0, 0, []

        match_settings = self.model.matching
        word_offsets = [match.start() for match in self.word.finditer(text)]
        quote_boundaries = [
            offset for match in self.quotation.finditer(text) for offset in match.span()
        ]

        def compute_weights(index: int, n_words: int) -> tuple[float, float]:
            """Return the (direct use, mention) weights of a match, one of which is always 0."""
            strength = self._strength(words[index], n_words)
            context = words[
                max(0, index - match_settings.window) : index
                + match_settings.window
                + 1
            ]
            if bisect_right(quote_boundaries, word_offsets[index]) % 2:
                return 0.0, strength * match_settings.quoted
            if not ADDRESSING_CUES.isdisjoint(context):
                return 1 - (1 - strength) * match_settings.addressed, 0.0
            if not REPORTING_CUES.isdisjoint(context):
                return 0.0, strength * match_settings.reported
            return strength, 0.0

        match_indices = [
            index for index, word in enumerate(words) if self.matches[word]
        ]
        score = _combine_match_weights(
            [compute_weights(index, len(words)) for index in match_indices]
        )
        strong_indices = [
            index
            for index in match_indices
            if self.model.terms[self.matches[words[index]][1]] >= match_settings.strong
        ]
        strong_weights = [
            compute_weights(index, match_settings.usual_words)
            for index in strong_indices
        ]
        for start, index in enumerate(strong_indices):
            score = max(
                score,
                _combine_match_weights(
                    strong_weights[
                        start : bisect_left(
                            strong_indices, index + match_settings.usual_words
                        )
                    ]
                ),
            )
        return (
            score,
            len(match_indices),
            sorted({words[index] for index in match_indices}),
        )

    def _strength(self, word: str, n_words: int) -> float:
        match_settings, (edits, term) = self.model.matching, self.matches[word]
        strength = (
            self.model.terms[term]
            * self.model.per_edit.get(term, match_settings.per_edit) ** edits
        )
        return strength / (
            strength + (1 - strength) * max(1, n_words / match_settings.usual_words)
        )


def _combine_match_weights(weights: list[tuple[float, float]]) -> float:
    """Return the probability that any direct use or the strongest mention is abusive (noisy-OR)."""
    use_weights, mention_weights = zip(*weights)
    return 1 - math.prod(1 - weight for weight in (max(mention_weights), *use_weights))


def _sample_labels(labels: DataFrame, settings: LexiconSettings) -> DataFrame:
    valid_labels = labels.select("id", F.col("toxic").try_cast("int")).filter(
        "id IS NOT NULL AND toxic IN (0, 1)"
    )
    sampled_labels = valid_labels.filter(
        F.pmod(F.xxhash64("id"), F.lit(max(valid_labels.count(), 1)))
        < settings.max_examples
    )
    return materialize(sampled_labels.groupBy("id").agg(F.max("toxic").alias("toxic")))


def _learn_terms(
    toxic_doc_words: DataFrame, word_counts: DataFrame, settings: LexiconSettings
) -> dict[str, float]:
    """Return the words significantly associated with toxic documents, mapped to their smoothed precision.

    A heavily duplicated toxic document makes all its rare words look toxic, so each document gives full
    support only to its strongest word. For its other words, documents with the same top two words count once.
    """
    n_repeated, n_toxic, n_clean = word_counts.agg(
        F.count_if(F.col("n_toxic") + F.col("n_clean") > 2),
        total("n_toxic"),
        total("n_clean"),
    ).first()
    if not n_toxic or not n_clean:
        return {}
    base_rate = n_toxic / (n_toxic + n_clean)
    clean_count = F.col("n_clean")

    def is_significant(toxic_count: Column) -> Column:
        """Check minimum precision and significance against the base rate (Chernoff bound, corrected for multiple tests)."""
        precision = toxic_count / (toxic_count + clean_count)
        log_likelihood_ratio = toxic_count * F.log(precision / base_rate) + F.coalesce(
            clean_count * F.log((1 - precision) / (1 - base_rate)), F.lit(0.0)
        )
        return (precision >= max(settings.min_precision, base_rate)) & (
            log_likelihood_ratio > math.log(n_repeated + 1)
        )

    strength = (F.col("n_toxic") + _PRIOR_WEIGHT * base_rate) / (
        F.col("n_toxic") + clean_count + _PRIOR_WEIGHT
    )
    candidates = materialize(word_counts.filter(is_significant(F.col("n_toxic"))))
    candidate_struct = F.struct(strength.alias("strength"), "word", "n_clean")
    doc_candidates = (
        join_lookup(
            toxic_doc_words, candidates, "word", "inner", max_rows=candidates.count()
        )
        .groupBy("id")
        .agg(F.sort_array(F.collect_set(candidate_struct), asc=False).alias("found"))
    )
    exploded_candidates = doc_candidates.select(
        F.slice("found.word", 1, 2).alias("leaders"), F.inline("found")
    )
    support = F.col("support")
    terms = (
        exploded_candidates.groupBy("word", "strength", "n_clean", "leaders")
        .count()
        .groupBy("word", "strength", "n_clean")
        .agg(
            F.sum(
                F.when(F.col("leaders")[0] == F.col("word"), F.col("count")).otherwise(
                    1
                )
            ).alias("support")
        )
        .filter(is_significant(support))
    )
    term_rows = terms.select("word", "strength").collect()
    release_materialized(candidates)
    return dict(sorted(term_rows))


def _analyze_term_neighbours(
    word_counts: DataFrame,
    terms: Mapping[str, float],
    settings: LexiconSettings,
    match_settings: MatchSettings,
) -> tuple[frozenset[str], dict[str, float]]:
    """Derive non-toxic look-alikes and per-term edit multipliers from the training words that fuzzy-match a term."""
    allowed_edits = match_settings.allowed_edits(terms)

    def build_matcher():
        lexicon = FuzzyLexicon(allowed_edits)
        return lambda word: (
            None if word in allowed_edits else (lexicon.nearest(word) or (0, None))[1]
        )

    precision = F.col("n_toxic") / (F.col("n_toxic") + F.col("n_clean"))
    counts_with_term = materialize(
        word_counts.withColumn("term", apply_text_udf(build_matcher, "word", "string"))
    )
    neighbours = counts_with_term.filter(F.isnotnull("term"))
    non_toxic_words = neighbours.filter(precision < settings.min_precision).select(
        "word"
    )
    look_alikes = frozenset(non_toxic_words.toArrow()["word"].to_pylist())
    n_toxic_neighbours = F.count_if(precision >= settings.min_precision)
    edit_multiplier = (n_toxic_neighbours + _PRIOR_WEIGHT * match_settings.per_edit) / (
        F.count("*") + _PRIOR_WEIGHT
    )
    per_edit = dict(
        neighbours.groupBy("term")
        .agg(F.least(edit_multiplier, F.lit(match_settings.per_edit)))
        .collect()
    )
    release_materialized(counts_with_term)
    return look_alikes, per_edit
