"""cardtrail: visit-log analytics on Spark.

A visit log records which card (a tourist pass) was presented at which point
of interest (POI) and when.  The package cleans raw exports, keeps a keyed
swipe store, measures daily usage, rebuilds itineraries, counts transitions,
derives the most popular route, finds where cards leave a route and how crowded
the alternatives were, and clusters visitors with distributed k-modes.

Every operator takes and returns Spark DataFrames; nothing is computed on the
driver except model-sized results (a route, a set of centroids).
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
