"""DataFrame helpers shared by the text operators."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    md5,
    octet_length,
    regexp_replace,
    split,
    struct,
    to_json,
    unhex,
)

from tallyhouse.workspace import written_table

BROADCAST_BYTES = 32 << 20


class PassthroughFrame:
    """A DataFrame wrapper that gives temporary names to all columns except `input_cols`.

    An operator can then add intermediate columns without colliding with the passthrough columns.
    """

    def __init__(self, df: DataFrame, *input_cols: str):
        self._names = {
            name if name in input_cols else f"_carried_{i}": name
            for i, name in enumerate(df.columns)
        }
        self.rows = df.toDF(*self._names)

    def restore(self, result_df: DataFrame, *output_cols: str) -> DataFrame:
        """Restore the original columns and append `output_cols`, which replace any with the same name."""
        output_names = {name.lower() for name in output_cols}
        original_cols = [
            col(temp_name).alias(name)
            for temp_name, name in self._names.items()
            if name.lower() not in output_names
        ]
        return result_df.select(*original_cols, *output_cols)


def split_words(text: str = "text") -> Column:
    """Split a text column into words on ASCII whitespace. A null text produces an empty array."""
    # Java splits on a single literal character much faster than on a regex.
    return array_remove(
        split(regexp_replace(coalesce(text, lit("")), r"[\t-\r]", " "), " "), ""
    )


def text_key(text: str = "text") -> Column:
    """Return the text's 16-byte MD5 digest as a join key, so joins do not require unique document ids."""
    return unhex(md5(coalesce(text, lit(""))))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row.

    Catalyst inlines a plain alias into every filter and lambda that uses it, but never inlines generator output.
    The values are computed in a projection below the generator, where they are compiled rather than interpreted.
    """
    projected_df = df.select(
        "*",
        struct(*[value.alias(name) for name, value in columns.items()]).alias(
            "_settled"
        ),
    )
    return projected_df.select("*", inline(array("_settled"))).drop("_settled")


def materialise_for_join(df: DataFrame, label: str) -> DataFrame:
    """Materialise `df` and add a broadcast hint if its size as JSON is at most `BROADCAST_BYTES`.

    Joining texts to a small result then avoids a shuffle; joining to a larger one still shuffles them.
    """
    materialised_df = written_table(df, label)
    size_bytes = (
        materialised_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return (
        broadcast(materialised_df) if size_bytes <= BROADCAST_BYTES else materialised_df
    )


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object using cloudpickle to include its class definition, which a plain broadcast omits."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
