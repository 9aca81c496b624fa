"""Quality rules that compare a document's histograms with its language profile. Spark SQL only.

Two histograms are compared by Jensen-Shannon distance: one of character classes, and one of the language's most
frequent words with a final bin for all other words. The first detects all-caps text, symbol noise and tables;
the second detects keyword lists, menus and repetitive generated text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_repeat,
    array_size,
    array_sort,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    median,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    shiftleft,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.frames import (
    PassthroughFrame,
    materialise_for_join,
    with_columns_evaluated_once,
    split_words,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import top_rows
from tallyhouse.workspace import written_table

REPEAT_WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"
# Lower-case and caseless letters, including combining marks.
PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
# Upper-case letters, digits and common sentence punctuation. Anything else falls into a final catch-all class.
EXTRA_CHARACTER_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:?'"()\p{Pd}\p{Pi}\p{Pf}¿。、，""",
)
CHARACTER_BINS = len(EXTRA_CHARACTER_CLASSES) + 3

RESULT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "char_distance",
    "word_distance",
)


@dataclass(frozen=True)
class DivergenceRules:
    """Thresholds for rejecting a document.

    The base rules reject documents with fewer than `min_words` words, or more than `max_repeat_percent` of their
    words in repeated windows. Distances range from 0 to 1 and require at least `min_chars` characters or
    `min_histogram_words` words respectively. To allow for sampling noise in short texts, the squared threshold
    is increased by `chance_allowance` x bins / sample size.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.3
    max_word_distance: float = 0.3
    min_chars: int = 100
    min_histogram_words: int = 30
    chance_allowance: float = 0.2


def language_profiles(
    docs: DataFrame,
    n_common_words: int = 20,
    max_word_length: int = 5,
    min_chars: int = 100,
    min_docs: int = 10,
) -> DataFrame:
    """Build one profile per `lang`, including null, with `char_shares`, `common_words` and `word_shares`.

    Uses all documents with at least `min_chars` characters; languages with fewer than `min_docs` such documents
    get no profile. Character shares are medians across documents, so they are robust to outliers. Common words
    are the most frequent words of up to `max_word_length` characters, which favours function words over topic words.
    """
    eligible_docs = docs.select("lang", "text").filter(
        length("text") >= max(min_chars, 1)
    )
    # Round the shares to bound the size of the histogram needed to compute each median.
    shares = [
        floor(col("char_counts")[i] / col("n_chars") * 10_000 + 0.5)
        for i in range(CHARACTER_BINS)
    ]
    char_profiles = (
        _with_character_counts(eligible_docs)
        .groupBy("lang")
        .agg(array(*map(median, shares)).alias("medians"), F.count("*").alias("n_docs"))
        .filter(col("n_docs") >= min_docs)
    )
    short_word = when(length("word") <= max_word_length, col("word")).alias("word")
    words = eligible_docs.select("lang", explode(split_words()).alias("word"))
    word_counts = written_table(
        words.groupBy("lang", short_word).count(), "word-counts"
    )
    top_words = (
        top_rows(
            word_counts.filter("word IS NOT NULL"),
            ["-count", "word"],
            n_common_words,
            within=["lang"],
            name="rank",
        )
        .groupBy("lang")
        .agg(array_sort(collect_list(struct("rank", "word", "count"))).alias("top"))
    )
    word_totals = word_counts.groupBy("lang").agg(F.sum("count").alias("n_words"))
    return lookup(
        lookup(char_profiles, top_words, ["lang"]), word_totals, ["lang"]
    ).select(
        "lang",
        _normalise_counts(col("medians")).alias("char_shares"),
        col("top.word").alias("common_words"),
        _normalise_counts(_append_remainder(col("top.count"), col("n_words"))).alias(
            "word_shares"
        ),
    )


def with_quality_verdict(
    docs: DataFrame,
    profiles: DataFrame | None = None,
    rules: DivergenceRules = DivergenceRules(),
) -> DataFrame:
    """Evaluate each full text against `profiles`, which defaults to `language_profiles(docs)`.

    Adds these columns, replacing any with the same names:

    - `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines that duplicate
      an earlier line) and `n_repeat_words` (words in eight-word windows that occur more than once in the text);
    - `base_failed` and `kept`, which is true if the base rules and both distance checks pass;
    - `char_distance` and `word_distance`, null if the text is too short or its language has no profile.

    A null or empty text has no words and fails. Rows are evaluated independently, so duplicate rows get the same
    result and ids are ignored. Empty input produces empty output.
    """
    passthrough = PassthroughFrame(docs, "lang", "text")
    return passthrough.restore(
        _apply_quality_rules(passthrough.rows, profiles, rules), *RESULT_COLUMNS
    )


def drop_divergent(
    docs: DataFrame,
    profiles: DataFrame | None = None,
    rules: DivergenceRules = DivergenceRules(),
) -> DataFrame:
    """Return the rows that `with_quality_verdict` marks as `kept`, with only their original columns."""
    passthrough = PassthroughFrame(docs, "lang", "text")
    return passthrough.restore(
        _apply_quality_rules(passthrough.rows, profiles, rules).filter("kept")
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Compute the Jensen-Shannon distance between two probability arrays: 0 if equal, 1 if their supports are disjoint."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    kl_sum = _array_sum(
        zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))
    )
    return sqrt(F.abs(kl_sum) / 2)


def _apply_quality_rules(
    docs: DataFrame, profiles: DataFrame | None, rules: DivergenceRules
) -> DataFrame:
    profiles = materialise_for_join(
        language_profiles(docs) if profiles is None else profiles, "language-profiles"
    )
    max_common_words = profiles.agg(F.max(array_size("common_words"))).first()[0] or 0
    lines = split(coalesce("text", lit("")), "\n")
    df = with_columns_evaluated_once(
        _with_character_counts(lookup(docs, profiles, ["lang"])),
        words=transform(split_words(), lambda word: xxhash64(word)),
        lines=F.filter(lines, lambda line: btrim(line, lit(" \t\v\f\r")) != ""),
    )
    df = _with_window_hashes(df)
    common_hashes = [xxhash64(get("common_words", i)) for i in range(max_common_words)]
    common_counts = array(
        *[size("words") - size(array_remove("words", word)) for word in common_hashes]
    ).cast("array<int>")
    df = with_columns_evaluated_once(
        df,
        n_words=size("words").cast("long"),
        word_chars=col("n_chars") - col("char_counts")[0],
        n_symbols=regexp_count("rest", lit(SYMBOLS)).cast("long"),
        n_dup_lines=(size("lines") - size(array_distinct("lines"))).cast("long"),
        n_repeat_words=_count_repeated_words(col("windows")),
        word_counts=F.slice(common_counts, 1, array_size("common_words")),
    )
    n_words = col("n_words")
    n_chars = col("n_chars")
    char_distance = jensen_shannon_distance(
        _normalise_counts(col("char_counts")), col("char_shares")
    )
    word_shares = _normalise_counts(_append_remainder(col("word_counts"), n_words))
    word_distance = jensen_shannon_distance(word_shares, col("word_shares"))
    df = with_columns_evaluated_once(
        df,
        base_failed=(n_words < rules.min_words)
        | (100 * col("n_repeat_words") > rules.max_repeat_percent * n_words),
        char_distance=when(n_chars >= rules.min_chars, char_distance),
        word_distance=when(n_words >= rules.min_histogram_words, word_distance),
    )

    def is_within_threshold(
        distance_col: str, threshold: float, shares_col: str, sample_size: Column
    ) -> Column:
        adjusted_threshold = sqrt(
            threshold**2
            + try_divide(rules.chance_allowance * size(shares_col), sample_size)
        )
        return coalesce(col(distance_col) <= adjusted_threshold, lit(True))

    passes_char_check = is_within_threshold(
        "char_distance", rules.max_char_distance, "char_shares", n_chars
    )
    passes_word_check = is_within_threshold(
        "word_distance", rules.max_word_distance, "word_shares", n_words
    )
    return df.withColumn(
        "kept", ~col("base_failed") & passes_char_check & passes_word_check
    )


def _with_character_counts(docs: DataFrame) -> DataFrame:
    """Add `n_chars` and `char_counts`, with bins for whitespace, plain letters, each extra class and all others.

    Classes are counted in `rest`, the text with spaces and a-z removed, so only one regex scans the full text.
    """
    text = coalesce("text", lit(""))
    df = with_columns_evaluated_once(
        docs,
        n_chars=length(text).cast("long"),
        n_spaces=octet_length(text) - octet_length(replace(text, lit(" "))),
        rest=regexp_replace(text, "[a-z ]+", ""),
    )

    def count_in_rest(char_class: str) -> Column:
        return length(regexp_replace("rest", f"[^{char_class}]+", ""))

    counts = [
        col("n_spaces") + count_in_rest(r"\t-\r"),
        col("n_chars")
        - col("n_spaces")
        - length("rest")
        + count_in_rest(PLAIN_LETTERS),
        *map(count_in_rest, EXTRA_CHARACTER_CLASSES),
    ]
    counts_df = with_columns_evaluated_once(df, classed=array(*counts))
    return counts_df.withColumn(
        "char_counts",
        _append_remainder(col("classed"), col("n_chars")).cast("array<long>"),
    )


def _with_window_hashes(df: DataFrame) -> DataFrame:
    """Add `windows`: a 64-bit hash of each sliding window of `REPEAT_WINDOW` hashes in `words`, built by doubling the width."""
    df, width = df.withColumn("windows", col("words")), 1
    while width < REPEAT_WINDOW:
        n_windows = greatest(size("windows") - width, lit(0))
        halves = F.slice("windows", 1, n_windows), F.slice(
            "windows", 1 + width, n_windows
        )
        doubled = zip_with(
            *halves, lambda left, right: left.bitwiseXOR(shiftleft(right, width))
        )
        df = (
            with_columns_evaluated_once(df, doubled=doubled)
            .drop("windows")
            .withColumnRenamed("doubled", "windows")
        )
        width *= 2
    return df


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows, sorting by hash so that duplicates are adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def accumulate_coverage(acc: Column, start: Column) -> Column:
        n_new_words = least(start - acc["start"], lit(REPEAT_WINDOW))
        return struct((acc["words"] + n_new_words).alias("words"), start.alias("start"))

    indexed_windows = transform(
        windows,
        lambda window, start: struct(window.alias("hash"), start.alias("start")),
    )
    # Bind the sorted windows to a lambda variable via a one-element array, to avoid re-sorting on every reference.
    starts = transform(array(sort_array(indexed_windows)), find_duplicate_starts)[0]
    coverage = aggregate(
        starts,
        struct(lit(0).alias("words"), lit(-REPEAT_WINDOW).alias("start")),
        accumulate_coverage,
    )
    return (
        when(size(array_distinct(windows)) < size(windows), coverage["words"])
        .otherwise(0)
        .cast("long")
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _append_remainder(counts: Column, total: Column) -> Column:
    return concat(counts, array(total - _array_sum(counts)))


def _normalise_counts(counts: Column) -> Column:
    totals = array_repeat(_array_sum(counts), size(counts))
    return zip_with(counts, totals, lambda count, total: try_divide(count, total))
