"""Prefilter a large table at scan time, using a Bloom filter to avoid shuffling it."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    collect_list,
    expr,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

BITS_PER_VALUE = 3
VALUES_PER_WORD = 3
# Cap the filter at 8 MB. Exceeding its capacity only raises the false positive rate.
MAX_WORDS = 2**20


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key_col: str, expected_num_keys: int
) -> DataFrame:
    """Return all rows whose `key_col` value appears in `keys_df`, plus some false positives.

    `expected_num_keys` is an estimate used to size the filter. An inaccurate one never causes false negatives.
    """
    num_words = min(expected_num_keys // VALUES_PER_WORD + 1, MAX_WORDS)

    def hash_to_bit(seed: int) -> Column:
        return expr(f"shiftleft(1L, pmod(hash({seed}, `{key_col}`), 64))")

    word_index = pmod(xxhash64(key_col), lit(num_words)).cast("int")
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit), map(hash_to_bit, range(BITS_PER_VALUE))
    )
    zero_words_df = df.sparkSession.range(num_words, numPartitions=1).select(
        "id", lit(0)
    )
    masks_df = keys_df.select(word_index.alias("Word"), mask.alias("Bits")).union(
        zero_words_df
    )
    words_df = masks_df.groupBy("Word").agg(bit_or("Bits").alias("Bits"))
    bit_array = words_df.agg(
        sort_array(collect_list(struct("Word", "Bits")))["Bits"]
    ).scalar()
    return df.filter(bitwise_not(get(bit_array, word_index)).bitwiseAND(mask) == 0)
