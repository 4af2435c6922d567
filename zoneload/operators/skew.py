"""Aggregations and joins for large DataFrames with skewed keys.

Hot keys are detected by sampling, then salted to distribute their rows across tasks. Sampling only affects
partitioning, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from zoneload.operators import joins
from zoneload.operators.reuse import materialize

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_HITS = 8
_MAX_HOT_KEYS = 1_000_000


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join to a ``lookup`` that has one row per key and grows with the data, so is never broadcast.

    ``df`` is read twice. Hot keys are salted, and their lookup rows are replicated for each salt.
    Join keys must have the same types on both sides, since their hashes are compared.
    """
    hot_keys = _find_hot_keys(df, keys)
    if hot_keys is None:
        return df.join(lookup, list(keys), how)
    df = _with_salt_counts(df, hot_keys, keys).withColumn(
        "salt", _compute_salt(salt_cols)
    )
    return (
        df.drop("salts")
        .join(
            _replicate_per_salt(_with_salt_counts(lookup, hot_keys, keys)),
            [*keys, "salt"],
            how,
        )
        .drop("salt")
    )


def find_duplicate_key_rows(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return rows whose key has multiple distinct ``order_cols`` values, with the lowest as the ``earliest`` struct.

    ``df`` is read twice but shuffled once, whereas aggregating and joining back would shuffle it twice. Rows with a
    unique key are dropped after that shuffle, and only hot keys need a further aggregation. Keys must not be null.
    """
    hot_keys = _find_hot_keys(df, keys)
    order_key = struct(*order_cols)
    salted = (
        df.withColumn("salts", lit(1))
        if hot_keys is None
        else _with_salt_counts(df, hot_keys, keys)
    )
    salt_window = Window.partitionBy(*keys, "salt")
    is_hot = col("salts") > 1
    earliest_if_duplicate = when(col("earliest") != col("latest"), col("earliest"))
    candidates = materialize(
        salted.withColumn("salt", _compute_salt(order_cols))
        .withColumns(
            {
                "earliest": F.min(order_key).over(salt_window),
                "latest": F.max(order_key).over(salt_window),
            }
        )
        .select(*salted.columns, "salt", earliest_if_duplicate.alias("earliest"))
        .filter(is_hot | col("earliest").isNotNull())
    )
    if hot_keys is None:
        return candidates.drop("salts", "salt")
    hot_key_bounds = (
        candidates.filter(is_hot)
        .groupBy(*keys, "salts")
        .agg(F.min(order_key).alias("earliest"), F.max(order_key).alias("latest"))
    )
    hot_key_earliest = materialize(
        hot_key_bounds.select(*keys, "salts", earliest_if_duplicate.alias("overall"))
    )
    if joins.estimate_size_bytes(hot_key_earliest) <= joins.BROADCAST_LIMIT_BYTES:
        candidates = candidates.join(
            broadcast(hot_key_earliest.drop("salts")), list(keys), "left"
        )
    else:
        candidates = candidates.join(
            _replicate_per_salt(hot_key_earliest), [*keys, "salt"], "left"
        )
    return candidates.select(
        *df.columns, coalesce("overall", "earliest").alias("earliest")
    ).dropna(subset="earliest")


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return hot key hashes with ``salts``, the square root of the estimated row count, or None if no key is hot.

    A hot key must account for at least a millionth of the frequent keys' hits, capping the result at a million rows.
    """
    sample = df.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
    hits = col("count")
    frequent_keys = materialize(
        sample.groupBy(xxhash64(*keys).alias("key_hash"))
        .count()
        .filter(hits >= _MIN_SAMPLE_HITS)
    )
    total_hits = frequent_keys.agg(F.sum(hits)).first()[0]
    if total_hits is None:
        return None
    salt_count = ceil(sqrt(hits / _SAMPLE_FRACTION)).cast("int")
    return frequent_keys.filter(hits >= total_hits / _MAX_HOT_KEYS).select(
        "key_hash", salt_count.alias("salts")
    )


def _with_salt_counts(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    hashed = df.withColumn("key_hash", xxhash64(*keys))
    return (
        hashed.join(broadcast(hot_keys), "key_hash", "left")
        .drop("key_hash")
        .fillna({"salts": 1})
    )


def _replicate_per_salt(lookup: DataFrame) -> DataFrame:
    return lookup.withColumn("salt", explode(sequence(lit(0), col("salts") - 1))).drop(
        "salts"
    )


def _compute_salt(salt_cols: Sequence[str]) -> Column:
    """Compute a row's salt. Including the partition ID distributes identical rows and is stable across task retries."""
    return pmod(F.hash(*salt_cols, spark_partition_id()), col("salts"))
