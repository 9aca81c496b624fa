"""Trial runs of the publishing jobs that read Parquet feeds and write to the session's shared scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import restatement
from tallyhouse.jobs.refresh import refresh
from tallyhouse.plans.portfolio import Portfolio
from tallyhouse.sources.catalog import describe_tables, scratch_namespace
from tallyhouse.sources.curated import BRAND_PERFORMANCE, CURATED_TABLES
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.publication import export_table, publish, read_export
from tallyhouse.workspace import materialize, scratch_folder, written_table


def catalog_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six curated tables to the catalog, replace them with a second version, and describe the result."""
    output = scratch_folder(spark, "published")
    namespace = scratch_namespace(spark)
    initial = refresh(Feeds.from_parquet(spark, folder), output, namespace, csv=False)
    republished = publish(
        {table: initial.read(table) for table in CURATED_TABLES},
        output,
        namespace,
        csv=False,
    )
    return describe_tables(spark, namespace, republished.tables)


def csv_export_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Export the brand fact table as sorted CSV, overwrite it with a second export, and read it back."""
    brand_fact = materialize(
        Portfolio.from_parquet(spark, folder).table(BRAND_PERFORMANCE)
    )
    output = scratch_folder(spark, "export")
    export_table(brand_fact, BRAND_PERFORMANCE, output)
    export_table(brand_fact, BRAND_PERFORMANCE, output)
    return read_export(spark, BRAND_PERFORMANCE, output)


def scorecard_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, restate without duplicate and null-vendor lines, and return the changes in each vendor's metrics."""
    feeds = Feeds.from_parquet(spark, folder)
    output = scratch_folder(spark, "published")
    previous = refresh(feeds, output, csv=False)
    withdrawn = written_table(restatement.find_suspect_lines(feeds), "withdrawn")
    return restatement.vendor_changes(
        previous, restatement.restate(feeds, withdrawn, output), feeds, withdrawn
    )
