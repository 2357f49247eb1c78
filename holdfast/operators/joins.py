"""Lookup joins that handle skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from holdfast import defaults
from holdfast.functions.text import column

BROADCAST_LIMIT_SETTING = "spark.holdfast.lookup.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.holdfast.lookup.hotKeyRows"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_HOT_KEY_ROWS = 100_000

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
# Capped because each hot key's lookup row is replicated to every salt bucket.
_MAX_SALT_BUCKETS = 8_192
# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 100
_SLOT_BYTES = 8
_SALT_COLUMN = "_lane"


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` (``left`` or ``inner``), which must be unique on ``join_key``.

    The lookup table is measured and broadcast if small enough. Otherwise both sides are shuffled,
    with hot keys salted to spread their rows across tasks. Either side may be scanned twice, so
    checkpoint inputs that are expensive to compute.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_key, how)
    return salted_join(df, lookup_df, join_key, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Run a salted :func:`lookup` that never broadcasts, for lookup tables that grow with the data."""
    n_buckets = min(
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MAX_SALT_BUCKETS,
    )
    is_hot_key = col(join_key).isin(_find_hot_keys(df, join_key))
    # Derive the salt from the partition ID. This also spreads out duplicate rows and,
    # unlike a random salt, is stable across task retries.
    salt = when(
        is_hot_key | isnull(join_key), spark_partition_id() % n_buckets
    ).otherwise(0)
    salt_values = sequence(lit(0), when(is_hot_key, n_buckets - 1).otherwise(0))
    replicated_df = lookup_df.withColumn(_SALT_COLUMN, explode(salt_values)).hint(
        "merge"
    )
    return (
        df.withColumn(_SALT_COLUMN, salt)
        .join(replicated_df, [join_key, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan the DataFrame to check whether its estimated size is within the session's broadcast limit."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return (
        df.agg(F.sum(sum(map(_size_in_bytes, df.schema)))).first()[0] or 0
    ) <= max_bytes


def _size_in_bytes(field: StructField) -> Column:
    """Estimate a value's size as its fixed-width row slot plus any variable-length data."""
    value = column(field.name)
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        value = to_json(value)
    elif not isinstance(field.dataType, StringType | BinaryType):
        return lit(_SLOT_BYTES)
    return _SLOT_BYTES + coalesce(octet_length(value), lit(0))


def _find_hot_keys(df: DataFrame, join_key: str) -> list:
    """Detect hot keys from a sample. Sampling affects only partitioning, never the join result."""
    hot_key_threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_key_threshold)
    counts_df = (
        df.select(join_key)
        .dropna()
        .sample(sample_fraction, defaults.SEED)
        .groupBy(join_key)
        .count()
    )
    hot_keys_df = counts_df.filter(
        col("count") >= hot_key_threshold * sample_fraction
    ).orderBy(desc("count"))
    return [row[join_key] for row in hot_keys_df.take(_MAX_HOT_KEYS)]
