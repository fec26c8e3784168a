"""Conversions between SQL arrays and MLlib vectors."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import col, expr, from_json, lit, struct, to_json
from pyspark.sql.types import StructType

SPARSE_VECTOR_TYPE = 0


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector from ascending ``indices`` and their ``values``.

    Spark has no SQL constructor for sparse vectors, but ``from_json`` can build them. Unlike a
    Python UDF, the JSON round trip keeps the rows in the JVM.
    """
    vector_struct = struct(
        lit(SPARSE_VECTOR_TYPE).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector_struct.alias("vector"))), schema)["vector"]


def positive_probability(probability_col: str) -> Column:
    """Extract the probability of label 1 from a binary classifier's probability vector."""
    return vector_to_array(col(probability_col))[1]


def double_array(values: Iterable[float]) -> Column:
    """Build a literal array of doubles."""
    return expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")
