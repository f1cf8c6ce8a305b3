"""Join and union helpers for tables with skewed keys."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    getbit,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from meterloom.functions.columns import ColumnOrName
from meterloom.operators.lineage import stage

# Keys with more rows than this are worth salting. Only the largest hot keys are broadcast.
_HOT_KEY_ROWS, _MAX_HOT_KEYS = 100_000, 10_000

# The bitmap filter stores 2**26 bits in 64-bit words, so it is at most about a million rows of two longs.
_BITMAP_FILTER_WORDS = 1 << 20


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls.

    Aggregating the result by key replaces several outer joins with one partially aggregated shuffle.
    """
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def size_in_bytes(rows: DataFrame) -> int:
    """Return the file size of a stored table, or Spark's conservative estimate for a computed one."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_in_broadcast(rows: DataFrame) -> bool:
    """Whether a table's size is within ``spark.sql.autoBroadcastJoinThreshold``.

    PySpark has no public call for either figure.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return size_in_bytes(rows) <= threshold


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    spread_by: ColumnOrName = "ts",
    salt_bits: int = 5,
    key_rows: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a much smaller lookup table with unique keys, using an inner, left, semi or anti join.

    A lookup within the broadcast threshold is broadcast. If its estimated size is too large, it is staged
    and measured again. If it still does not fit, it is replicated per salt, and ``rows`` is salted by
    ``spread_by`` and partition ID. This spreads a hot key across tasks even if its rows are duplicates,
    and a retried task produces the same salts. Adaptive query execution can split these tasks further.

    If ``key_rows`` names a lookup column holding each key's row count, only hot keys are salted.
    """
    join_keys = [on] if isinstance(on, str) else on
    can_broadcast = fits_in_broadcast(lookup)
    if not can_broadcast:
        lookup = stage(lookup)
        can_broadcast = fits_in_broadcast(lookup)
    if can_broadcast:
        return rows.join(broadcast(lookup), join_keys, how)
    max_salt = lit(2**salt_bits - 1)
    if key_rows:
        hot_keys = (
            lookup.filter(col(key_rows) > _HOT_KEY_ROWS)
            .orderBy(desc(key_rows), *join_keys)
            .limit(_MAX_HOT_KEYS)
        )
        hot_keys = broadcast(hot_keys.select(*join_keys, max_salt.alias("last_salt")))
        rows = rows.join(hot_keys, join_keys, "left")
        lookup = lookup.join(hot_keys, join_keys, "left")
        max_salt = coalesce("last_salt", lit(0))
    salted_rows = rows.withColumn(
        "salt", F.hash(spread_by, spark_partition_id()).bitwiseAND(max_salt)
    )
    replicated_lookup = lookup.withColumn("salt", explode(sequence(lit(0), max_salt)))
    return salted_rows.join(replicated_lookup, [*join_keys, "salt"], how).drop(
        "salt", "last_salt"
    )


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, *keys: ColumnOrName
) -> DataFrame:
    """Filter ``rows`` to the keys in ``keys_df``, plus some false-positive keys, without shuffling ``rows``.

    A key that passes keeps all of its rows. The keys are broadcast as a bitmap of bounded size
    (a single-hash Bloom filter), so the false positive rate grows with the number of keys.
    """
    key_hash = xxhash64(*keys)
    word_index = shiftright(key_hash, 6).bitwiseAND(_BITMAP_FILTER_WORDS - 1)
    bit_index = key_hash.bitwiseAND(63).cast("int")
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index))
    bitmap = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        bitmask.alias("sieve_bits")
    )
    joined = rows.withColumn("sieve_word", word_index).join(
        broadcast(bitmap), "sieve_word"
    )
    return joined.filter(getbit("sieve_bits", bit_index) == 1).select(rows.columns)
