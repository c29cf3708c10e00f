"""Column expressions shared by the operators: vector arithmetic, keyed
hashing and strict number parsing. All are built-in Spark expressions, so
they run inside whole-stage code generation."""

from clusterframe.functions.hashing import keyed_uniform
from clusterframe.functions.numbers import DECIMAL_PATTERN, finite_double, is_decimal
from clusterframe.functions.vectors import (
    nearest_center,
    squared_distance_arrays,
)

__all__ = [
    "DECIMAL_PATTERN",
    "finite_double",
    "is_decimal",
    "keyed_uniform",
    "nearest_center",
    "squared_distance_arrays",
]
