"""Fuzzy hashing with the binary Golay code, in which every 23-bit word is within three bits of one of 4,096 codewords.

If two words are within Hamming distance 2, the codeword nearest to their midpoint is within distance 4 of both.
Using the codewords within distance 4 of each word (either one or six) as hash keys therefore guarantees that the
two words share at least one key (Berkovich and El-Qawasmeh, 2000).
"""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, broadcast, col, explode, shiftright

WORD_BITS = 23
_CHECK_BITS = 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_SEARCH_RADIUS = 4


def with_nearby_codewords(df: DataFrame, word: Column) -> DataFrame:
    """Explode each row into one row per ``codeword`` (a 12-bit index) within Hamming distance 4 of ``word``."""
    syndrome_bits = (
        bit_count(word.bitwiseAND(_parity_check_mask(bit))) % 2 * (1 << bit)
        for bit in range(_CHECK_BITS)
    )
    errors = _errors_by_syndrome()
    # The lookup table always has 2,048 syndromes, so it is safe to broadcast.
    lookup_df = df.sparkSession.createDataFrame(
        pa.table({"syndrome": list(errors), "errors": list(errors.values())})
    )
    return (
        df.withColumn("syndrome", sum(syndrome_bits))
        .join(broadcast(lookup_df), "syndrome")
        .withColumn("error", explode("errors"))
        .select(
            *df.columns,
            shiftright(word.bitwiseXOR(col("error")), _CHECK_BITS).alias("codeword"),
        )
    )


def _syndrome(word: int) -> int:
    """Return ``word`` modulo the generator polynomial. This is 0 for codewords, so it depends only on error bits."""
    while word >> _CHECK_BITS:
        word ^= _GENERATOR_POLYNOMIAL << word.bit_length() - _CHECK_BITS - 1
    return word


def _parity_check_mask(check_bit: int) -> int:
    """Return the mask of word bits whose parity gives bit ``check_bit`` of the syndrome."""
    return sum(
        1 << bit for bit in range(WORD_BITS) if _syndrome(1 << bit) >> check_bit & 1
    )


def _errors_by_syndrome() -> dict[int, list[int]]:
    errors = defaultdict(list)
    for n_bits in range(_SEARCH_RADIUS + 1):
        for error in map(
            sum, combinations([1 << bit for bit in range(WORD_BITS)], n_bits)
        ):
            errors[_syndrome(error)].append(error)
    return errors
