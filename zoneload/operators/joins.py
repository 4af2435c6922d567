"""Join helpers that broadcast based on measured size, and otherwise salt hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

BROADCAST_LIMIT_BYTES = 64 << 20

ROWS_PER_SALT = 2_000_000
_MAX_SALTED_KEYS = 10_000


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is within the limit; otherwise leave the DataFrame to a shuffle join."""
    return broadcast(df) if size_bytes <= BROADCAST_LIMIT_BYTES else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of a materialised DataFrame by serialising its rows to JSON."""
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, spread_by: Column, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``facts``, which may be skewed on ``key``, to a materialised ``lookup``.

    A small lookup is broadcast. Otherwise rows with a hot key are salted with a hash of
    ``spread_by``, and the matching lookup row is replicated for each salt.
    """
    if estimate_size_bytes(lookup) <= BROADCAST_LIMIT_BYTES:
        return facts.join(broadcast(lookup), key, how)
    hot_keys = broadcast(_compute_salt_counts(facts, key))
    facts, lookup = (
        side.join(hot_keys, col(key).eqNullSafe(col("hot_key")), "left")
        .drop("hot_key")
        .fillna({"salts": 1})
        for side in (facts, lookup)
    )
    facts = facts.withColumn("salt", pmod(F.hash(spread_by), col("salts"))).drop(
        "salts"
    )
    lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    ).drop("salts")
    return facts.join(lookup, [key, "salt"], how).drop("salt")


def _compute_salt_counts(facts: DataFrame, key: str) -> DataFrame:
    """Return the salt count for each of the most frequent keys. Other keys join unsalted, with the same result."""
    return (
        facts.groupBy(col(key).alias("hot_key"))
        .agg(ceil(count("*") / ROWS_PER_SALT).cast("int").alias("salts"))
        .filter(col("salts") > 1)
        .orderBy(desc("salts"), "hot_key")
        .limit(_MAX_SALTED_KEYS)
    )
