"""Helpers for combining column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import when


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum the columns from left to right."""
    return reduce(operator.add, columns)


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression from ordered (condition, value) pairs. Callers may chain ``otherwise``."""
    (condition, value), *remaining_cases = cases
    return reduce(
        lambda acc, case: acc.when(*case), remaining_cases, when(condition, value)
    )
