"""Numeric expressions for linear models, and pseudo-random values that are deterministic across task retries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftrightunsigned

from tabrisk.functions.literals import literal


def finite(column: str) -> Column:
    """Cast the value to double, returning null if it is NaN or infinite."""
    return expr(f"if(abs(double({column})) < double('inf'), double({column}), NULL)")


def linear_combination(
    columns: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    """Return the intercept plus the weighted columns, summed in a fixed order so identical rows score identically."""
    terms = (
        f"{literal(weight)} * {column}"
        for column, weight in zip(columns, weights, strict=True)
    )
    return expr(" + ".join([literal(float(intercept)), *terms]))


def sigmoid(margin: str) -> Column:
    return expr(f"1 / (1 + exp(-{margin}))")


def random_key(seed: int, salt: str, *key_columns: str) -> Column:
    """Hash the seed, salt and key columns to a uniform 64-bit value, independent of partitioning and row order."""
    return expr(f"xxhash64({literal(seed)}, {literal(salt)}, {', '.join(key_columns)})")


def random_fraction(seed: int, salt: str, *key_columns: str) -> Column:
    """Return ``random_key`` scaled to a double in [0, 1)."""
    return shiftrightunsigned(random_key(seed, salt, *key_columns), 11) / float(2**53)
