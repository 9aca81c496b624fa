"""Read and write the project's CSV dialect: UTF-8 with a header row, minimal quoting and doubled inner quotes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    from_csv,
    inline,
    left,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.sources import csv_lines
from tallyhouse.sources.filesystem import safe_overwrite_writer
from tallyhouse.workspace import written_table

CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"'}
FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Parsed fields are all strings, which Spark's default codec compresses much less effectively.
STORED_CODEC = "zstd"

# Error codes for malformed records. The last two also make the rest of the file unreliable.
TOO_MANY, TOO_FEW, OPEN_QUOTE, OTHER_HEADER = FAULTS = (
    "too_many_fields",
    "too_few_fields",
    "unclosed_quote",
    "different_header",
)


class CsvError(ValueError):
    """Raised when a CSV file has a malformed record or is missing a column."""


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write `df` as a folder of CSV part files, gzipped if `compressed`, overwriting any previous export.

    Part files sorted by name preserve the row order of `df`. Surrounding whitespace and numeric precision are kept.
    """

    def format_double(column: str) -> str:
        # Avoid scientific notation: Spark would write twenty million as 2.0E7.
        format_lambda = "number -> regexp_replace(string(CAST(number AS DECIMAL(28, 10))), '(?<=[0-9])0+$', '')"
        # Without a lambda, codegen would inline this for all columns into one method too large for the JVM to compile.
        decimal_expr = f"transform(array({column}), {format_lambda})[0]"
        return f"IF(abs({column}) BETWEEN 1e7 AND 1e17, {decimal_expr}, string({column})) AS {column}"

    exprs = [
        format_double(f"`{name}`") if dtype == "double" else f"`{name}`"
        for name, dtype in df.dtypes
    ]
    options = {
        **CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    safe_overwrite_writer(df.selectExpr(*exprs), path).options(
        **options, **(FAST_GZIP if compressed else {})
    ).save(format="csv")


def read_csv_with_schema(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read `write_csv` output, failing if a header or value does not match the schema."""
    return spark.read.options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).csv(path, schema)


def read_csv(spark: SparkSession, path: str, number_as: str | None = None) -> DataFrame:
    """Read any CSV file or folder via `CsvRecords.sound`, eagerly raising `CsvError` on a malformed record."""
    records = CsvRecords.load(spark, path)
    records.check()
    return records.sound(number_as)


def read_csv_in_place(
    spark: SparkSession, path: str, number_as: str | None = None
) -> DataFrame:
    """Read CSV data that is scanned only once or twice. Like `read_csv`, but `number_as` is a bigint.

    Only irregular records are materialized. Regular lines are re-read from the source files on every action,
    so the files must not change while the result is in use.
    """
    header = read_header(spark, path)
    lines_df = csv_lines.repeatable_scan(spark, path)
    outline_df = _materialize_outline(lines_df, header)
    is_record, irregular_df = _resolve_irregular_records(outline_df, path, header)
    add_numbers = number_as and number_as not in header
    if not CsvRecords(header, irregular_df).broken().isEmpty():
        # Fall back to Spark's CSV reader, which may still parse these records, e.g. if they end in a bare CR.
        df = read_csv(spark, path, number_as)
        return (
            df.withColumn(number_as, df[number_as].cast("bigint"))
            if add_numbers
            else df
        )
    ranges_df = outline_df.filter(is_record).selectExpr(
        *csv_lines.SPLIT_KEY, "Place", "Last", "true AS InPlace"
    )
    ranges_df = ranges_df.union(
        irregular_df.selectExpr(*csv_lines.SPLIT_KEY, "Place", "Place", "false")
    )
    offsets_df = written_table(
        _compute_split_offsets(ranges_df, F.max("InPlace").alias("InPlace")),
        "csv-splits",
    )
    regular_df = lines_df.join(
        broadcast(offsets_df.filter("InPlace")), csv_lines.SPLIT_KEY
    ).filter(csv_lines.is_regular(header))
    number = expr("Place + Shift AS Number")
    df = regular_df.withColumn("Fields", csv_lines.regular_fields()).select(
        *_values(header), number
    )
    df = df.union(
        irregular_df.join(broadcast(offsets_df), csv_lines.SPLIT_KEY).select(
            *_field_names(header), number
        )
    )
    return (
        df.toDF(*header, number_as) if add_numbers else df.drop("Number").toDF(*header)
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or folder of part files."""
    return spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path).columns


def count_records(spark: SparkSession, path: str, header: list[str]) -> int:
    """Count the rows `read_csv` would return, without materializing them. A malformed record raises `CsvError`."""
    if not csv_lines.has_quoted_newlines(spark, path):
        # Count every field to prevent column pruning, which would hide malformed records.
        count_exprs = map(count, ["*", "Content", *_field_names(header)])
        records, malformed_count, *_ = (
            _parse_single_lines(spark, path, header).agg(*count_exprs).first()
        )
        return read_csv(spark, path).count() if malformed_count else records
    outline_df = _materialize_outline(csv_lines.scan_lines(spark, path), header)
    is_record, irregular_df = _resolve_irregular_records(outline_df, path, header)
    records = CsvRecords(header, irregular_df)
    records.check()
    counts_df = (
        outline_df.filter(is_record)
        .select("Lines")
        .union(records.sound().select(lit(1)))
    )
    return counts_df.agg(zeroifnull(F.sum("Lines"))).first()[0]


@dataclass(frozen=True)
class CsvRecords:
    """Records from a CSV file or folder of part files, parsed once and `stored` as Parquet in the shared folder.

    Large files are split across tasks, even if they contain quoted newlines. Mixed LF and CRLF line endings are
    supported, and blank lines are skipped.
    """

    header: list[str]
    stored: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CsvRecords":
        """Parse every field of every record, so that later column pruning cannot hide a malformed record."""
        header = read_header(spark, path)
        if not csv_lines.has_quoted_newlines(spark, path):
            return cls(
                header,
                _materialize_records(_parse_single_lines(spark, path, header), header),
            )
        lines_df = written_table(
            _parse_regular_lines(csv_lines.scan_lines(spark, path), header),
            "csv-lines",
            STORED_CODEC,
        )
        is_record, irregular_df = _resolve_irregular_records(
            written_table(csv_lines.outline(lines_df), "outline"), path, header
        )
        return cls(
            header,
            lines_df.filter(is_record).unionByName(
                irregular_df, allowMissingColumns=True
            ),
        )

    def sound(self, number_as: str | None = None) -> DataFrame:
        """Return the valid records, unordered, as string columns named after the header. Empty fields are null.

        If `number_as` is given and not in the header, add it as a sequence number in file and record order.
        The numbers are increasing but not necessarily consecutive.
        """
        valid_df = self.stored.filter("Fault IS NULL")
        aliases = dict(zip(_field_names(self.header), self.header))
        if number_as and number_as not in self.header:
            valid_df, aliases["Number"] = _with_record_numbers(valid_df), number_as
        return valid_df.select(*aliases).toDF(*aliases.values())

    def broken(self) -> DataFrame:
        """Return the File, Fault and Content of each malformed record."""
        return self.stored.filter("Fault IS NOT NULL").select(
            "File", "Fault", "Content"
        )

    def check(self, faults: Sequence[str] = FAULTS) -> None:
        """Raise `CsvError` with the file name if any record has one of the given faults."""
        errors_df = (
            self.broken()
            .filter(col("Fault").isin(*faults))
            .withColumn("Content", left("Content", lit(80)))
        )
        for file, fault, content in errors_df.orderBy("File", "Fault", "Content").take(
            1
        ):
            raise CsvError(
                f"{file} has a record with {fault.replace('_', ' ')}: {content!r}"
            )


def _field_names(header: Sequence[str]) -> list[str]:
    return [f"Field{i}" for i in range(len(header))]


def _text_schema(names: Sequence[str]) -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in [*names, "_broken_record"]]
    )


def _materialize_records(parsed_df: DataFrame, header: Sequence[str]) -> DataFrame:
    """Materialize parsed records, setting Fault on the malformed ones."""
    unquoted_text = regexp_replace(
        "Content", rf'(?<![^,])"{csv_lines.QUOTED_TEXT}"', ""
    )
    comma_count = regexp_count(unquoted_text, lit(","))
    count_fault = when(comma_count >= len(header), TOO_MANY).when(
        comma_count < len(header), TOO_FEW
    )
    return written_table(
        parsed_df.withColumn("Fault", coalesce("Fault", count_fault)),
        "csv-records",
        STORED_CODEC,
    )


def _materialize_outline(lines_df: DataFrame, header: Sequence[str]) -> DataFrame:
    irregular_content = when(~csv_lines.is_regular(header), col("Content"))
    return written_table(
        csv_lines.outline(lines_df.withColumn("Content", irregular_content)), "outline"
    )


def _resolve_irregular_records(
    outline_df: DataFrame, path: str, header: Sequence[str]
) -> tuple[Column, DataFrame]:
    """Return a predicate for regular lines in unambiguous files, and the materialized records of all other lines."""
    ambiguous_files = csv_lines.find_ambiguous_files(outline_df)
    in_ambiguous_file = col("File").isin(ambiguous_files)
    is_regular = col("Content").isNull()
    lines_df = outline_df.filter(~is_regular & ~in_ambiguous_file).select(
        *csv_lines.SPLIT_KEY, "Place", "Content"
    )
    if ambiguous_files:
        lines_df = lines_df.unionByName(
            csv_lines.scan_lines(outline_df.sparkSession, path).filter(
                in_ambiguous_file
            )
        )
    return is_regular & ~in_ambiguous_file, _materialize_records(
        _parse_multiline_records(lines_df, header), header
    )


def _parse_single_lines(
    spark: SparkSession, path: str, header: Sequence[str]
) -> DataFrame:
    """Parse with Spark's CSV reader, which fails if a part file's header differs. Content is null unless malformed."""
    reader = spark.read.options(
        **CSV_OPTIONS, enforceSchema=False, columnNameOfCorruptRecord="_broken_record"
    )
    df = reader.csv(path, _text_schema(header)).select(
        *csv_lines.position_columns(), lit(None).cast("string"), "*"
    )
    return df.toDF("File", "Split", "Place", "Fault", *_field_names(header), "Content")


def _parse_regular_lines(lines_df: DataFrame, header: Sequence[str]) -> DataFrame:
    """Split regular lines into fields without a shuffle. Only irregular lines keep their Content."""
    df = lines_df.withColumn(
        "Fields", when(csv_lines.is_regular(header), csv_lines.regular_fields())
    )
    content = expr("IF(Fields IS NULL, Content, NULL) AS Content")
    return df.select(*csv_lines.SPLIT_KEY, "Place", *_values(header), content)


def _values(header: Sequence[str]) -> list[Column]:
    """Return one column per element of Fields, unquoted and with empty values as null."""

    def parse_field(field: Column) -> Column:
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return (
            when(field.isin("", '""'), None)
            .when(field.startswith('"'), unquoted)
            .otherwise(field)
        )

    return [
        parse_field(col("Fields")[i]).alias(name)
        for i, name in enumerate(_field_names(header))
    ]


def _parse_multiline_records(lines_df: DataFrame, header: Sequence[str]) -> DataFrame:
    """Parse records that may span multiple lines into the same columns as `_parse_single_lines`."""
    field_names = _field_names(header)
    options = {
        "escape": '"',
        "lineSep": "\n",
        "columnNameOfCorruptRecord": "_broken_record",
    }
    parsed = from_csv("Content", _text_schema(field_names).simpleString(), options)
    df = csv_lines.assemble_records(lines_df).select("*", inline(array(parsed)))
    # Match Spark's default names for unnamed columns: _c0, _c1 and so on.
    actual_header = array(
        *[coalesce(name, lit(f"_c{i}")) for i, name in enumerate(field_names)]
    )
    header_mismatch = col("IsHeader") & (
        (actual_header != lit(list(header))) | col("_broken_record").isNotNull()
    )
    return (
        df.withColumn(
            "Fault",
            when(col("OpenQuote"), OPEN_QUOTE).when(header_mismatch, OTHER_HEADER),
        )
        .filter("NOT IsHeader OR Fault IS NOT NULL")
        .withColumn(
            "Content",
            expr("IF(coalesce(Fault, _broken_record) IS NULL, NULL, Content)"),
        )
        .select("File", "Split", "Place", "Fault", *field_names, "Content")
    )


def _with_record_numbers(records_df: DataFrame) -> DataFrame:
    """Add Number, as a string like the other fields. Only one row per file split is sorted and broadcast."""
    offsets_df = broadcast(
        _compute_split_offsets(records_df.withColumn("Last", col("Place")))
    )
    return records_df.join(offsets_df, csv_lines.SPLIT_KEY).withColumn(
        "Number", expr("string(Place + Shift)")
    )


def _compute_split_offsets(ranges_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute, per split, the offset (Shift) that converts Place to a record number, plus any `extra_aggs`.

    Each row of `ranges_df` covers the records from Place to Last.
    """
    bounds = [F.min("Place").alias("First"), F.max("Last").alias("Last")]
    running_total = F.sum(expr("Last - First + 1")).over(
        Window.orderBy(*csv_lines.SPLIT_KEY)
    )
    splits_df = ranges_df.groupBy(*csv_lines.SPLIT_KEY).agg(*bounds, *extra_aggs)
    return splits_df.withColumn("Shift", running_total - col("Last")).drop(
        "First", "Last"
    )
