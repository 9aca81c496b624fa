"""Spark test helpers."""

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def frame(spark: SparkSession, **columns: Iterable) -> DataFrame:
    """Create a DataFrame with one column per keyword argument."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session config values and restore the originals on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield the block's job metrics, populated on exit: `shuffled` and `wrote` row counts, and `shuffled_bytes`."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    for stage in map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids):
        metrics.update(
            shuffled=stage.shuffleWriteRecords(),
            shuffled_bytes=stage.shuffleWriteBytes(),
            wrote=stage.outputRecords(),
        )
