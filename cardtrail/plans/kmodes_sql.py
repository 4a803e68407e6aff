"""SQL (DuckDB dialect) that states what the deterministic k-modes steps return.

Tables: ``category_rows(row_id, features)`` and ``start_modes(mode_set,
cluster, centroid)``.  Null is its own category (``IS DISTINCT FROM``); mode
ties go to the smallest value with null first.
"""

EXPLODED_CTE = """e AS (SELECT row_id, j, features[j + 1] AS v
  FROM (SELECT row_id, features, unnest(range(len(features))) AS j FROM category_rows) t)"""

DIST_CTE = """sm AS (SELECT DISTINCT mode_set, cluster, centroid FROM start_modes),
dist AS (SELECT sm.mode_set, r.row_id, sm.cluster, r.features,
    CAST(list_sum(list_transform(range(len(r.features)),
      lambda j: CASE WHEN r.features[j + 1] IS DISTINCT FROM sm.centroid[j + 1] THEN 1 ELSE 0 END)) AS INTEGER)
    AS distance
  FROM category_rows r CROSS JOIN sm),
assign AS (SELECT mode_set, row_id, features, cluster, distance AS cost FROM dist
  QUALIFY row_number() OVER (PARTITION BY mode_set, row_id ORDER BY distance, cluster) = 1)"""

CVC_CTE = """cvc AS (SELECT mode_set, cluster, CAST(j AS INTEGER) AS attr, features[j + 1] AS value, count(*) AS n
  FROM (SELECT mode_set, cluster, features, unnest(range(len(features))) AS j FROM assign) t
  GROUP BY 1, 2, 3, 4)"""

ATTRIBUTE_VALUE_COUNTS_SQL = "WITH " + EXPLODED_CTE + """
SELECT CAST(j AS INTEGER) AS attr, v AS value, count(*) AS n FROM e GROUP BY 1, 2"""

CAO_DENSITIES_SQL = "WITH " + EXPLODED_CTE + """,
f AS (SELECT j, v, count(*) AS n FROM e GROUP BY 1, 2),
tot AS (SELECT count(*) AS n, max(len(features)) AS m FROM category_rows)
SELECT e.row_id, sum(f.n) / (any_value(tot.m) * any_value(tot.n)) AS density
FROM e JOIN f ON e.j = f.j AND e.v IS NOT DISTINCT FROM f.v CROSS JOIN tot GROUP BY e.row_id"""

MATCHING_DISTANCES_SQL = "WITH " + DIST_CTE + """
SELECT mode_set, row_id, cluster, distance FROM dist"""

NEAREST_MODE_ASSIGNMENT_SQL = "WITH " + DIST_CTE + """
SELECT mode_set, row_id, cluster, cost FROM assign"""

CLUSTER_VALUE_COUNTS_SQL = "WITH " + DIST_CTE + ",\n" + CVC_CTE + """
SELECT * FROM cvc"""

CLUSTER_MODES_SQL = "WITH " + DIST_CTE + ",\n" + CVC_CTE + """
SELECT mode_set, cluster, list(value ORDER BY attr) AS centroid FROM (
  SELECT * FROM cvc
  QUALIFY row_number() OVER (PARTITION BY mode_set, cluster, attr ORDER BY n DESC, value ASC NULLS FIRST) = 1) t
GROUP BY 1, 2"""

CLUSTERING_COST_SQL = "WITH " + DIST_CTE + """
SELECT mode_set, CAST(sum(cost) AS BIGINT) AS total_cost, sum(cost) / count(*) AS mean_cost
FROM assign GROUP BY 1"""

KMODES_PREDICT_SQL = "WITH " + DIST_CTE + """
SELECT row_id, cluster FROM assign WHERE mode_set = 3"""
