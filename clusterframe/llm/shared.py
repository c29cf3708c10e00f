"""Sending one object to all executors once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession


def shared[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object's attributes; the result rebuilds it inside a task."""
    kind, state = type(value), spark.sparkContext.broadcast(vars(value))

    def get() -> T:
        copy = object.__new__(kind)
        vars(copy).update(state.value)
        return copy

    return get
