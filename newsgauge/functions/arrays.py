"""Array expressions."""

import json
from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, struct, to_json, unwrap_udt
from pyspark.sql.types import StructType


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a large array from a single literal; ``lit`` would create one expression per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def sparse_vector_indices(vector: Column | str) -> Column:
    """Return the sorted, zero-based indices of a sparse Spark ML vector's stored values."""
    return unwrap_udt(vector)["indices"]


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse Spark ML vector from ascending indices and their values.

    Spark has no built-in function for this, so a JSON round trip is used to avoid a Python UDF.
    """
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(column.alias(name) for name, column in fields.items())).alias(
        "vector"
    )
    return from_json(to_json(struct(vector)), StructType().add("vector", VectorUDT()))[
        "vector"
    ]
