"""Load a CSV feed's valid records and quarantine malformed ones for redelivery."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import run_in_parallel
from tallyhouse.functions.columns import quoted_columns
from tallyhouse.functions.parsing import without_markers
from tallyhouse.sources.csv_files import OPEN_QUOTE, OTHER_HEADER, CsvRecords
from tallyhouse.sources.filesystem import safe_overwrite_writer


class LoadResult(NamedTuple):
    """The `loaded` records (string columns named from the header) and `quarantined` records (File, Fault, Content)."""

    loaded: DataFrame
    quarantined: DataFrame


def load_with_quarantine(spark: SparkSession, path: str, output: str) -> LoadResult:
    """Write each record of a CSV file or folder to `<output>/loaded` or `<output>/quarantined`, overwriting both.

    Records are validated only on whether their field count matches the header. Empty fields and null markers become
    null. An unclosed quote or mismatched header makes parsing unreliable, so either fails the load with the file
    name before anything is overwritten.
    """
    records = CsvRecords.load(spark, path)
    records.check([OPEN_QUOTE, OTHER_HEADER])
    valid = records.sound()
    tables = LoadResult(
        valid.select(*map(without_markers, quoted_columns(valid))).toDF(*valid.columns),
        records.broken(),
    )

    def write_and_reload(name: str) -> DataFrame:
        df = getattr(tables, name)
        safe_overwrite_writer(df, f"{output}/{name}").save(format="parquet")
        return spark.read.schema(df.schema).parquet(f"{output}/{name}")

    return LoadResult(*run_in_parallel(spark, write_and_reload, LoadResult._fields))
