"""Deduplicate runs of consecutive lines across a corpus by winnowing over line hashes.

Winnowing is described by Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting" (2003). Boilerplate is often shorter than the winnowing window, so shorter runs are counted
exactly. The implementation uses only native Spark expressions.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrate.llm.frames import document_key, join_decisions, pack_row, unpack_row
from roadrate.llm.text import ASCII_WHITESPACE, word_count
from roadrate.operators.skew import join_lookup
from roadrate.session import materialize, release_materialized


@dataclass(frozen=True)
class RunSettings:
    """Deduplication thresholds. A repeated run is removed if it has at least `min_lines` lines or `min_words` words.

    Shorter runs may repeat by chance, so they are removed as boilerplate only if they appear in at least
    `min_documents` documents.
    """

    min_lines: int = 3
    min_words: int = 50
    min_documents: int = 5

    def __post_init__(self):
        if self.min_lines < 1 or self.min_words < 1 or self.min_documents < 1:
            raise ValueError(
                "A run needs at least one line, one word and one document."
            )

    @property
    def reach(self) -> int:
        """Number of lines to extend a fingerprint by. The next fingerprint's overlapping extension covers the rest."""
        return max(self.min_lines - 1, 1)


def remove_repeated_runs(
    docs_df: DataFrame,
    settings: RunSettings = RunSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove repeated runs of lines that meet the length threshold, keeping the first by document id and position.

    Shorter runs, down to a single word, are also deduplicated if they appear in at least `min_documents` documents.

    Replaces the text and adds `n_lines` (before removal), `n_removed` and `removed_runs`, the removed ranges as
    zero-based `first` and `last` line numbers. Lines are split on line feeds, trimmed and compared by 64-bit
    hash. Blank lines are ignored when matching and are removed only from inside a run.

    Null text stays null and has no lines; empty text stays empty. Null ids sort last. Rows with the same id
    and text count as one document and get the same result. Empty input returns an empty DataFrame.
    """
    packed_df = pack_row(
        docs_df,
        doc=document_key(id_column, text_column),
        lines=F.split(text_column, "\n"),
    )
    hashed_df = materialize(
        packed_df.select("doc", _hash_lines(F.col("lines")).alias("lines"))
    )
    long_runs_df = materialize(
        _extend_to_runs(
            _filter_shared_fingerprints(_winnow_fingerprints(hashed_df, settings)),
            settings,
        )
    )
    common_lines_df = materialize(_find_common_lines(hashed_df, settings))
    short_runs_df = materialize(_find_short_runs(hashed_df, common_lines_df, settings))
    duplicates_df = _find_duplicate_runs(
        long_runs_df, _find_first_occurrences(long_runs_df)
    ).union(
        _find_duplicate_runs(
            short_runs_df, _find_first_boilerplate_occurrences(short_runs_df, settings)
        )
    )
    removals_df = materialize(_collect_line_numbers(duplicates_df))
    release_materialized(hashed_df, long_runs_df, common_lines_df, short_runs_df)

    marked_df = join_decisions(
        packed_df.drop("lines"), removals_df, "doc", "left"
    ).select(
        "row",
        F.split(F.col("row")[text_column], "\n").alias("lines"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
    )
    lines = F.col("lines")
    removed_idx = F.col("removed")
    retained_idx = F.array_except(F.transform(lines, lambda _, i: i), removed_idx)
    return unpack_row(
        marked_df,
        **{
            text_column: F.array_join(
                F.transform(retained_idx, lambda i: lines[i]), "\n"
            )
        },
        n_lines=F.coalesce(F.array_size(lines), F.lit(0)),
        n_removed=F.size(removed_idx),
        removed_runs=_to_consecutive_ranges(removed_idx),
    )


def _hash_lines(lines: Column) -> Column:
    """Return the hash, word count and line number of each non-blank line."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        line_hash = F.xxhash64(F.btrim(line, F.lit(ASCII_WHITESPACE)))
        return F.struct(
            line_hash.alias("hash"),
            word_count(line).alias("words"),
            line_number.alias("number"),
        )

    return F.filter(F.transform(lines, to_line_struct), lambda line: line["words"] > 0)


def _winnow_fingerprints(hashed_df: DataFrame, settings: RunSettings) -> DataFrame:
    """Select the minimum-hash line of each window with its `neighbours`, which are null outside the document.

    A window is the shortest run from a given line that meets the length threshold. Its size and minimum
    depend only on its own lines, so every occurrence of a run selects the same fingerprint.
    """
    lines, radius = F.col("lines"), settings.reach

    def find_min_hash_index(_: Column, start: Column) -> Column:
        window_lines = [
            F.get(lines, start + offset) for offset in range(settings.min_lines)
        ]
        words_before = accumulate(
            [line["words"] for line in window_lines], initial=F.lit(0)
        )
        candidates = [
            F.when(
                line.isNotNull() & (n_words < settings.min_words),
                F.struct(line["hash"], F.lit(offset).alias("step")),
            )
            for offset, (line, n_words) in enumerate(zip(window_lines, words_before))
        ]
        return start + F.array_min(F.array(candidates))["step"]

    def get_neighbours(position: Column) -> Column:
        return F.array(
            [F.get(lines, position + offset) for offset in range(-radius, radius + 1)]
        )

    contexts = F.transform(
        F.array_distinct(F.transform(lines, find_min_hash_index)), get_neighbours
    )
    contexts_df = hashed_df.select("doc", F.explode(contexts).alias("neighbours"))
    return contexts_df.withColumn("fingerprint", F.col("neighbours")[radius]["hash"])


def _filter_shared_fingerprints(fingerprints_df: DataFrame) -> DataFrame:
    """Keep the rows whose fingerprint occurs more than once."""
    repeated_df = (
        fingerprints_df.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    return join_lookup(fingerprints_df, repeated_df, "fingerprint", "left_semi")


def _extend_to_runs(fingerprints_df: DataFrame, settings: RunSettings) -> DataFrame:
    """Generate every left and right extension of each fingerprint that meets the length threshold.

    Runs are matched by their `content` hash, which avoids a pairwise self-join. The extensions of
    consecutive fingerprints overlap, and together cover a repeated run of any length.
    """
    radius = settings.reach

    def build_run(left: int, right: int) -> Column:
        return _run(
            [F.col("neighbours")[radius + offset] for offset in range(-left, right + 1)]
        )

    runs = F.array(
        [
            build_run(left, right)
            for left in range(radius + 1)
            for right in range(radius + 1 - left)
        ]
    )
    meets_threshold = (F.col("length") >= settings.min_lines) | (
        F.col("words") >= settings.min_words
    )
    return (
        fingerprints_df.select("doc", F.inline(runs))
        .filter(F.col("words").isNotNull() & meets_threshold)
        .drop("length")
    )


def _find_common_lines(hashed_df: DataFrame, settings: RunSettings) -> DataFrame:
    """Return the line hashes found in at least `min_documents` rows. Only these can start a boilerplate run."""
    counts_df = (
        hashed_df.select(F.explode(F.array_distinct("lines.hash")).alias("hash"))
        .groupBy("hash")
        .count()
    )
    return counts_df.filter(F.col("count") >= settings.min_documents).select("hash")


def _find_short_runs(
    hashed_df: DataFrame, common_lines_df: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return every run of up to `settings.reach` lines that starts with a common line."""
    lines = F.col("lines")
    window_lines = F.col("ahead")
    max_length = settings.reach
    windows = F.transform(
        lines,
        lambda _, start: F.array(
            [F.get(lines, start + offset) for offset in range(max_length)]
        ),
    )
    windows_df = hashed_df.select("doc", F.explode(windows).alias("ahead")).withColumn(
        "hash", window_lines[0]["hash"]
    )
    runs = F.array(
        [
            _run([window_lines[offset] for offset in range(length)])
            for length in range(1, max_length + 1)
        ]
    )
    return (
        join_lookup(windows_df, common_lines_df, "hash", "left_semi")
        .select("doc", F.inline(runs))
        .filter(F.isnotnull("words"))
    )


def _run(lines: list[Column]) -> Column:
    """Build a run struct from consecutive lines. `words` is null if the run extends outside the document."""
    return F.struct(
        F.xxhash64(*[line["hash"] for line in lines]).alias("content"),
        sum(line["words"] for line in lines).alias("words"),
        F.lit(len(lines)).alias("length"),
        lines[0]["number"].alias("first"),
        lines[-1]["number"].alias("last"),
    )


def _find_first_occurrences(runs_df: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct run as `origin`."""
    return runs_df.groupBy("content", "words").agg(
        F.min(F.struct("doc", "first")).alias("origin")
    )


def _find_first_boilerplate_occurrences(
    runs_df: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return the first occurrence of each run that appears in at least `min_documents` distinct documents."""
    per_document_df = runs_df.groupBy("content", "words", "doc").agg(
        F.min("first").alias("first")
    )
    counts_df = per_document_df.groupBy("content", "words").agg(
        F.min(F.struct("doc", "first")).alias("origin"),
        F.count("*").alias("n_documents"),
    )
    return counts_df.filter(F.col("n_documents") >= settings.min_documents).drop(
        "n_documents"
    )


def _find_duplicate_runs(
    runs_df: DataFrame, first_occurrences_df: DataFrame
) -> DataFrame:
    """Return the runs that come after the first occurrence of the same content."""
    is_duplicate = F.struct("doc", "first") > F.col("origin")
    return join_lookup(
        runs_df,
        first_occurrences_df,
        ["content", "words"],
        "left_semi",
        only_if=is_duplicate,
    ).select("doc", "first", "last")


def _collect_line_numbers(runs_df: DataFrame) -> DataFrame:
    """Collect the sorted, distinct line numbers covered by each document's runs."""
    line_numbers_df = runs_df.select(
        "doc", F.explode(F.sequence("first", "last")).alias("number")
    )
    return line_numbers_df.groupBy("doc").agg(
        F.sort_array(F.collect_set("number")).alias("removed")
    )


def _to_consecutive_ranges(numbers: Column) -> Column:
    """Collapse sorted integers into inclusive ranges of consecutive values."""
    starts = F.array_except(numbers, F.transform(numbers, lambda number: number + 1))
    ends = F.array_except(numbers, F.transform(numbers, lambda number: number - 1))
    return F.zip_with(
        starts,
        ends,
        lambda first, last: F.struct(first.alias("first"), last.alias("last")),
    )
