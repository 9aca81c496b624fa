"""Assemble CSV lines into records when quoted fields contain newlines.

Spark's multiLine mode reads each file in a single task and supports only one line ending per feed. This module
splits files as plain text instead. Each line sets, toggles or preserves the quote state (whether a quote is open),
and so does each split as a whole. The initial state of every split can therefore be derived from one summary row
per split, after which the splits are processed in parallel.

This requires a shuffle, which most lines can skip: a regular line is a complete record by itself. `outline` collapses
regular lines, and `find_ambiguous_files` detects files where that is unsafe. All lines of those files are shuffled.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)

QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{QUOTED_TEXT}"|[^,"][^,]*+)?'
COMPLETE_RECORD = rf"\A{FIELD}(?:,{FIELD})*+\z"
# A line that begins outside quotes and ends inside them.
OPENING_LINE = rf'\A(?:(?:"{QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT}\z'
# A field without a stray quote or carriage return.
REGULAR_FIELD = rf'(?:"{QUOTED_TEXT}"|[^,"\r]*+)'
STRIP_LINE_ENDING_SQL = (
    "IF(endswith(Content, '\\r'), left(Content, length(Content) - 1), Content)"
)

SPLIT_KEY = ["File", "Split"]


def position_columns() -> list[Column]:
    """Return the columns that locate a scanned row. Sorting by File, Split and Place gives file and line order."""
    return [
        col("_metadata.file_path").alias("File"),
        col("_metadata.file_block_start").alias("Split"),
        monotonically_increasing_id().alias("Place"),
    ]


def has_quoted_newlines(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside quotes, stopping at the first match."""
    return (
        not spark.read.text(path)
        .filter(col("value").contains('"') & col("value").rlike(OPENING_LINE))
        .isEmpty()
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files as text, returning each line's `position_columns` and Content."""
    return spark.read.text(path, lineSep="\n").select(
        *position_columns(), col("value").alias("Content")
    )


def repeatable_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like `scan_lines`, with `position_columns` that are deterministic across actions.

    Spark replans file partitions for every job based on the current cores and settings. An RDD's partitions are fixed.
    """
    lines_jdf = scan_lines(spark, path)._jdf
    # Equivalent to `createDataFrame(df.rdd, df.schema)`, without serializing the rows through Python.
    return DataFrame(
        spark._jsparkSession.createDataFrame(lines_jdf.javaRDD(), lines_jdf.schema()),
        spark,
    )


def is_regular(header: Sequence[str]) -> Column:
    """Return a predicate for non-blank, non-header lines with exactly one well-formed field per header column."""
    header_pattern = ",".join(f'"?+(?:{re.escape(name)})?+"?+' for name in header)
    record_pattern = (
        rf"{REGULAR_FIELD}(?:,{REGULAR_FIELD}){{{max(len(header) - 1, 0)}}}+"
    )
    return col("Content").rlike(
        rf"\A(?!{header_pattern}\r?\z)(?![ \t\r]*+\z){record_pattern}\r?\z"
    )


def regular_fields() -> Column:
    """Split a regular line into an array of fields, keeping their quotes."""
    text = expr(STRIP_LINE_ENDING_SQL)
    extracted_fields = regexp_extract_all(
        concat(text, lit(",")), lit(f"({REGULAR_FIELD}),")
    )
    return when(col("Content").contains('"'), extracted_fields).otherwise(
        split(text, ",")
    )


def outline(lines_df: DataFrame) -> DataFrame:
    """Collapse each split's regular lines (marked by null Content) into one row, keeping one row per irregular line.

    Lines is the number of lines a row represents; Place and Last are their first and last positions.
    """
    irregular_key = when(col("Content").isNotNull(), col("Place")).alias("Alone")
    range_aggs = [
        F.min("Place").alias("Place"),
        F.max("Place").alias("Last"),
        count("*").alias("Lines"),
    ]
    return (
        lines_df.groupBy(*SPLIT_KEY, "Content", irregular_key)
        .agg(*range_aggs)
        .drop("Alone")
    )


def find_ambiguous_files(outline_df: DataFrame) -> list[str]:
    """Return the files in which a regular line is not a record, because it is inside quotes or is the first line.

    Quote states are exact up to the first such line, since a regular line that begins outside quotes ends outside them.
    """
    window = Window.partitionBy(*SPLIT_KEY)
    next_position = coalesce(
        lead("Place").over(window.orderBy("Place")), F.max("Last").over(window) + 1
    )
    states_df = _with_line_quote_states(outline_df).withColumn(
        "Following", next_position
    )
    ambiguous_df = states_df.filter(
        "IF(Content IS NULL, Before = 1 OR IsHeader, After = 1 AND Following > Place + 1)"
    )
    return [file for (file,) in ambiguous_df.select("File").distinct().collect()]


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble non-blank records with `position_columns`, Content (without the line ending), IsHeader and OpenQuote.

    `lines_df` comes from `scan_lines` and may omit the regular lines of unambiguous files. Mixed LF and CRLF line
    endings are supported. OpenQuote flags a record whose quote is not properly closed.
    """
    states_df = _with_line_quote_states(lines_df)
    is_single_line = expr("Before = 0 AND After = 0")
    single_line_df = _strip_line_ending(
        states_df.filter(is_single_line & _is_non_blank())
    ).withColumn("OpenQuote", lit(False))
    multiline_df = _strip_line_ending(_join_lines(states_df.filter(~is_single_line)))
    return single_line_df.unionByName(
        multiline_df.withColumn("OpenQuote", ~col("Content").rlike(COMPLETE_RECORD))
    )


def _is_non_blank() -> Column:
    return col("Content").isNull() | col("Content").rlike(r"[^ \t\r]")


def _with_line_quote_states(lines_df: DataFrame) -> DataFrame:
    """Add IsHeader and the quote state Before and After each line."""
    lines_df = _with_quote_transitions(lines_df)
    split_window = (
        Window.partitionBy(*SPLIT_KEY)
        .orderBy("Place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Safe to broadcast: there is one row per split, and Spark already holds a list of splits to plan the scan.
    joined_df = lines_df.join(
        broadcast(_split_entry_states(lines_df)), SPLIT_KEY
    ).withColumn(
        "IsHeader",
        (col("Split") == 0) & (count_if(_is_non_blank()).over(split_window) == 1),
    )
    return _with_running_states(
        joined_df, Window.partitionBy(*SPLIT_KEY).orderBy("Place"), col("Entering")
    )


def _with_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Add each line's quote state transition: Sets is the forced state, if any (1 = in quotes); Flips toggles it."""
    text = col("Content")
    end_states = text.rlike(OPENING_LINE).cast("int") * 2 + concat(
        lit('"'), text
    ).rlike(OPENING_LINE).cast("int")
    # The high bit is the end state if the line begins outside quotes; the low bit, if it begins inside.
    return lines_df.withColumn(
        "Outcomes", when(text.contains('"'), end_states).otherwise(1)
    ).selectExpr(
        *lines_df.columns,
        "CASE Outcomes WHEN 0 THEN 0 WHEN 3 THEN 1 END AS Sets",
        "int(Outcomes = 2) AS Flips",
    )


def _split_entry_states(lines_df: DataFrame) -> DataFrame:
    """Compute the initial quote state (Entering) of each split.

    A split's net transition is that of its last state-setting line, followed by any later toggles.
    """
    splits_df = lines_df.groupBy(*SPLIT_KEY).agg(
        expr("max_by(Sets, IF(Sets IS NULL, NULL, Place)) AS Sets"),
        expr("max(IF(Sets IS NULL, -1, Place)) AS SetAt"),
        expr("collect_list(IF(Flips = 1, Place, NULL)) AS FlippedAt"),
    )
    transitions_df = splits_df.withColumn(
        "Flips", expr("size(filter(FlippedAt, place -> place > SetAt))")
    )
    states_df = _with_running_states(
        transitions_df, Window.partitionBy("File").orderBy("Split"), lit(0)
    )
    return states_df.select(*SPLIT_KEY, col("Before").alias("Entering"))


def _with_running_states(
    transitions_df: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add the quote state Before and After each transition, which applies Sets (if any), then toggles Flips times."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    base_state = last(expr("Sets - Flipped"), ignorenulls=True).over(preceding_window)
    return (
        transitions_df.withColumn(
            "Flipped", zeroifnull(F.sum("Flips").over(preceding_window))
        )
        .withColumn(
            "Before", pmod(coalesce(base_state, initial_state) + col("Flipped"), lit(2))
        )
        .withColumn("After", expr("(coalesce(Sets, Before) + Flips) % 2"))
    )


def _join_lines(lines_df: DataFrame) -> DataFrame:
    """Concatenate lines into records, first within each split and then across split boundaries."""

    def concat_ordered_by(key: str) -> Column:
        return array_join(
            sort_array(collect_list(struct(key, "Content")))["Content"], "\n"
        ).alias("Content")

    start_position = F.max(when(col("Before") == 0, col("Place"))).over(
        Window.partitionBy(*SPLIT_KEY).orderBy("Place")
    )
    fragments_df = (
        lines_df.withColumn("Begun", start_position)
        .groupBy(*SPLIT_KEY, "Begun")
        .agg(
            concat_ordered_by("Place"),
            F.max("IsHeader").alias("IsHeader"),
            max_by("After", "Place").alias("After"),
        )
    )
    record_start = when(
        col("Begun").isNotNull(), struct("Split", col("Begun").alias("Place"))
    )
    # Each complete record gets its own window partition. A split has at most two incomplete fragments.
    fragment_window = Window.partitionBy(
        "File", when(col("After") == 0, record_start)
    ).orderBy("Split", "Begun")
    return (
        fragments_df.withColumn("Start", F.max(record_start).over(fragment_window))
        .groupBy("File", "Start.Split", "Start.Place")
        .agg(concat_ordered_by("Split"), F.max("IsHeader").alias("IsHeader"))
    )


def _strip_line_ending(records_df: DataFrame) -> DataFrame:
    return records_df.selectExpr(
        *SPLIT_KEY, "Place", f"{STRIP_LINE_ENDING_SQL} AS Content", "IsHeader"
    )
