"""Matching (Hamming) distance between categorical vectors, as Spark expressions.

Vectors are arrays of equal width; null is a category of its own (null
equals null and differs from any value).  The expressions are built-in
higher-order functions, evaluated inside the JVM.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_literal(value, spark_type: str) -> Column:
    """A constant of a nested type, written as one JSON string.

    The optimizer folds ``from_json`` of a literal into a single literal, so
    thousands of values cost one expression node instead of one per value.
    """
    return F.from_json(F.lit(json.dumps(value)), spark_type)


def matching_distance(a: Column, b: Column) -> Column:
    """Number of positions where ``a`` and ``b`` differ (null-safe)."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), lambda t: t))


def nearest_centroid(features: Column, centroids: Column) -> Column:
    """Struct ``(d, c)``: distance to, and index of, the nearest centroid.

    ``centroids`` is an array of vectors; ties go to the lowest index because
    structs compare field by field.
    """
    return F.array_min(F.transform(
        centroids,
        lambda cen, i: F.named_struct(F.lit("d"), matching_distance(features, cen), F.lit("c"), i)))


def centroids_literal(centroids, element_type: str) -> Column:
    """An ``array<array<T>>`` literal of k vectors."""
    return json_literal([list(c) for c in centroids], f"array<array<{element_type}>>")


def centroid_map_literal(centroids_by_model: dict, element_type: str) -> Column:
    """A ``map<string, array<array<T>>>`` literal keyed by the model id as text."""
    return json_literal({str(k): [list(c) for c in v] for k, v in centroids_by_model.items()},
                        f"map<string,array<array<{element_type}>>>")
