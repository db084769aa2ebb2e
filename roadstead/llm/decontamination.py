"""Detect benchmark contamination with a prefix-filtered set similarity join.

Each window of a benchmark item is a multiset of word shingles, sorted by ascending corpus
frequency. A match on `needed` of its `span` shingles must include one of the rarest
`span - needed + 1`, so only that prefix is joined to the passages. Candidates are pruned by length
and position, and the rest are verified word by word.

The corpus is read once. Only passages that pass `screening` are shuffled, and passages are
deduplicated across documents before comparison.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstead.llm.documents import sanitize_text, exclude_documents
from roadstead.llm.screening import screen_documents
from roadstead.operators.shaping import salted_join, with_column_once
from roadstead.scratch import checkpoint_to_parquet

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_PASSAGE_KEYS = ["shape", "starts", "passage"]
_SHINGLE_KEYS = ["shape", "shingle"]


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching documents against benchmark text.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter
    or `window_words` is None. A `containment` of 1 requires a word-for-word match. Below that,
    a document span of the same length must contain that fraction of the window's shingles, in any
    order. Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z is
    lowercased.
    """

    window_words: int | None = 10
    containment: float = 1.0
    shingle_words: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.containment <= 1:
            raise ValueError("containment must be above 0 and at most 1")
        if self.shingle_words < 1 or (
            self.window_words is not None and self.window_words < 1
        ):
            raise ValueError("Windows and shingles need at least one word")


def _benchmark_windows(benchmark: DataFrame, window_words: int | None) -> DataFrame:
    """Return distinct pairs of `item_id` (cast to string) and window text (`wording`)."""
    lowercased = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)
    items_df = with_column_once(benchmark.select("item_id", "text"), "words", words)
    window_size = F.least(F.size("words"), F.lit(window_words))
    return (
        items_df.filter(F.size("words") > 0)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), F.size("words") - window_size + 1))
        )
        .select(
            F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
            F.array_join(F.slice("words", F.col("first"), window_size), " ").alias(
                "wording"
            ),
        )
        .distinct()
    )


def _with_window_stats(windows_df: DataFrame, config: OverlapConfig) -> DataFrame:
    return (
        windows_df.withColumn("size", F.size(F.split("wording", " ")))
        .withColumn("width", F.least("size", F.lit(config.shingle_words)))
        .withColumn("span", F.expr("size - width + 1"))
        .withColumn("needed", F.ceil(F.col("span") * config.containment * (1 - 1e-12)))
        .withColumn("shape", F.expr("32 * width + length(bin(span))"))
    )


def _shingles(words_col: str) -> Column:
    starts = F.sequence(F.lit(1), F.size(words_col) - F.col("width") + 1)
    return F.transform(
        starts,
        lambda start: F.array_join(F.slice(words_col, start, F.col("width")), " "),
    )


def _explode_shingles(df: DataFrame, text_col: str, position_col: str) -> DataFrame:
    """Explode `text_col` into one row per `shingle`, with its index in `position_col`."""
    tokenized_df = with_column_once(df, "words", F.split(text_col, " "))
    return tokenized_df.select(
        *df.columns, F.posexplode(_shingles("words")).alias(position_col, "shingle")
    )


def _prefix_shingles(windows_df: DataFrame, frequencies_df: DataFrame) -> DataFrame:
    """Return each window's rarest shingles, at least one of which must occur in any match."""
    shingles_df = salted_join(
        _explode_shingles(windows_df, "wording", "offset"),
        frequencies_df,
        _SHINGLE_KEYS,
        "left",
    )
    frequency_window = Window.partitionBy("wording").orderBy(
        F.asc_nulls_first("frequency"), "offset"
    )
    ranked_df = shingles_df.withColumn("rank", F.row_number().over(frequency_window))
    return ranked_df.filter("rank <= span - needed + 1 AND frequency > 0").drop(
        "rank", "frequency"
    )


def _shingle_multiset(words_col: str) -> Column:
    """Return the shingles of `words_col`, numbering duplicates so set operations preserve them."""

    def number_occurrences(sorted_shingles: Column) -> Column:
        def add_occurrence_number(shingle: Column, index: Column) -> Column:
            return F.concat_ws(
                " ", index - F.array_position(sorted_shingles, shingle), shingle
            )

        return F.transform(sorted_shingles, add_occurrence_number)

    return F.transform(F.array(F.sort_array(_shingles(words_col))), number_occurrences)[
        0
    ]


def _verify_candidates(candidates_df: DataFrame, verbatim: bool) -> DataFrame:
    """Return each `start` offset at which a passage matches a window, with its `containment`."""
    starts_expr = (
        "array(position - offset)"
        if verbatim
        else "sequence(position - span + 1, position)"
    )
    in_bounds_df = (
        with_column_once(candidates_df, "words", F.split("passage", " "))
        .withColumn("start", F.explode(F.expr(starts_expr)))
        .filter(
            "start >= 0 AND start < starts AND size(words) - start - width + 1 >= needed"
        )
    )
    comparison_df = with_column_once(
        in_bounds_df, "found", F.expr("slice(words, start + 1, size)")
    )
    if verbatim:
        shared_count = F.expr("IF(array_join(found, ' ') = wording, span, 0)")
    else:
        comparison_df = comparison_df.drop(
            "shingle", "position", "offset", "words"
        ).distinct()
        comparison_df = with_column_once(
            comparison_df, "wanted", F.split("wording", " ")
        )
        shared_count = F.size(
            F.array_intersect(_shingle_multiset("found"), _shingle_multiset("wanted"))
        )
    return (
        with_column_once(comparison_df, "shared", shared_count)
        .filter("shared >= needed")
        .selectExpr(
            *_PASSAGE_KEYS,
            "wording",
            "start",
            "size(found) AS size",
            "shared / span AS containment"
        )
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the screened rows of `docs` and their benchmark matches."""
    items_df = checkpoint_to_parquet(_benchmark_windows(benchmark, config.window_words))
    windows_df = checkpoint_to_parquet(
        _with_window_stats(items_df.select("wording").distinct(), config)
    )
    screened_df = checkpoint_to_parquet(screen_documents(docs, windows_df))
    occurrences_df = screened_df.select("document", F.inline("passages"))
    passages_df = checkpoint_to_parquet(occurrences_df.groupBy(*_PASSAGE_KEYS).count())
    shingles_df = _explode_shingles(
        passages_df.withColumn("width", F.expr("int(shape / 32)")),
        "passage",
        "position",
    )
    frequencies_df = shingles_df.groupBy(*_SHINGLE_KEYS).agg(
        F.sum("count").alias("frequency")
    )
    prefixes_df = checkpoint_to_parquet(
        _prefix_shingles(windows_df, frequencies_df.hint("merge"))
    )
    candidates_df = salted_join(
        shingles_df.drop("width", "count"), prefixes_df.hint("merge"), _SHINGLE_KEYS
    )
    verified_df = checkpoint_to_parquet(
        _verify_candidates(candidates_df, verbatim=config.containment == 1)
    )
    item_matches_df = salted_join(verified_df, items_df, ["wording"]).drop("wording")
    matches_df = salted_join(
        occurrences_df.distinct(), item_matches_df, _PASSAGE_KEYS
    ).selectExpr(
        "document",
        "item_id",
        "first_word + start AS start",
        "first_word + start + size AS end",
        "containment",
    )
    return screened_df, matches_df


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find all matches of `benchmark` (`item_id`, `text`) windows in `docs` (`doc_id`, `text`).

    Returns the `document` key, the `item_id` as a string (empty for null), the word offsets `start`
    and `end` (exclusive), and the `containment`. Texts without words match nothing. Duplicate rows
    in either table count once, and benchmark rows that share an id are treated as one item.
    """
    return _find_matches(docs, benchmark, config)[1]


def _count_covered_words(intervals: Column) -> Column:
    """Count the words in the union of sorted intervals."""

    def merge_interval(acc: Column, interval: Column) -> Column:
        max_end = F.greatest(acc["reached"], interval["end"])
        added_count = max_end - F.greatest(acc["reached"], interval["start"])
        return F.struct(
            (acc["words"] + added_count).alias("words"), max_end.alias("reached")
        )

    return F.aggregate(
        intervals, F.expr("struct(0L AS words, 0L AS reached)"), merge_interval
    )["words"]


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `n_words`, the matched word count `n_hit` and sorted `items` for each row of `docs`.

    A word covered by several matches counts once. Null or empty text has no words, and an empty
    benchmark matches nothing. Rows with duplicate or null ids are each evaluated on their own text,
    and duplicate rows are preserved in the output.
    """
    screened_df, matches_df = _find_matches(docs, benchmark, config)
    match_stats_df = matches_df.groupBy("document").agg(
        _count_covered_words(
            F.sort_array(F.collect_set(F.struct("start", "end")))
        ).alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("items"),
    )
    return salted_join(
        screened_df.drop("passages"), match_stats_df, ["document"], "left"
    ).select(
        "document.doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of `docs` that match no benchmark window, unchanged.

    Rows with null or empty text are kept. Duplicate rows are either all kept or all dropped.
    """
    return exclude_documents(docs, find_overlaps(docs, benchmark, config))
