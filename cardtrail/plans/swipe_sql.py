"""SQL (DuckDB dialect) that states what the swipe jobs compute.

Each constant is a complete query over tables registered under their own
names (``swipes``, ``crowd_probes``, ``tour_routes``).  Tests run them in
DuckDB and compare with the Spark jobs in ``swipe_jobs``.
"""

# Clean swipes: non-null fields, one row per (card_id, datetime), latest load wins,
# ties to the greatest POI.
CLEAN_SWIPES_CTE = """clean AS (
  SELECT card_id, datetime, poi FROM (
    SELECT card_id, datetime, poi,
           row_number() OVER (PARTITION BY card_id, datetime ORDER BY loaded_at DESC, poi DESC) AS rn
    FROM swipes
    WHERE card_id IS NOT NULL AND datetime IS NOT NULL AND poi IS NOT NULL) t
  WHERE rn = 1)"""

# Every clean swipe with its 0-based position and neighbours in the card's path.
SEQUENCE_CTE = """seq AS (
  SELECT card_id, datetime, poi,
         CAST(row_number() OVER w - 1 AS INTEGER) AS pos,
         lag(poi) OVER w AS prev_poi, lead(poi) OVER w AS next_poi, lead(datetime) OVER w AS next_time
  FROM clean WINDOW w AS (PARTITION BY card_id ORDER BY datetime))"""

EDGES_CTE = """edges AS (
  SELECT poi AS src, next_poi AS dst, count(*) AS cnt FROM seq WHERE next_poi IS NOT NULL GROUP BY 1, 2)"""

VOCAB_CTE = """vocab AS (SELECT DISTINCT poi FROM clean)"""

# The greedy route: most common first stop, then the busiest exit to an unvisited POI.
ROUTE_CTE = """route(step, poi, score, seen) AS (
  (SELECT 0, poi, CAST(NULL AS BIGINT), [poi] FROM seq WHERE pos = 0
   GROUP BY poi ORDER BY count(*) DESC, poi LIMIT 1)
  UNION ALL
  (SELECT step + 1, v.poi, coalesce(e.cnt, 0), list_append(seen, v.poi)
   FROM route JOIN vocab v ON NOT list_contains(seen, v.poi)
   LEFT JOIN edges e ON e.src = route.poi AND e.dst = v.poi
   QUALIFY row_number() OVER (ORDER BY coalesce(e.cnt, 0) DESC, v.poi) = 1))"""

ROUTE_ARRAY_CTE = """r AS (SELECT coalesce(list(poi ORDER BY step), []) AS stops, count(*) AS p FROM route)"""

FIRST_DEVIATION_CTE = """dev AS (
  SELECT s.card_id,
         min(CASE WHEN s.poi <> coalesce(r.stops[s.pos + 1], 'END') THEN s.pos END) AS i
  FROM seq s, r GROUP BY s.card_id),
dev_rows AS (
  SELECT s.card_id, s.pos, s.datetime, s.poi, s.prev_poi, coalesce(r.stops[s.pos + 1], 'END') AS expected
  FROM seq s JOIN dev d ON s.card_id = d.card_id AND s.pos = d.i, r)"""


def with_ctes(*ctes: str, body: str, recursive: bool = False) -> str:
    head = "WITH RECURSIVE " if recursive else "WITH "
    return head + ",\n".join(ctes) + "\n" + body


BASE = (CLEAN_SWIPES_CTE,)
SEQ = (CLEAN_SWIPES_CTE, SEQUENCE_CTE)
ROUTE = (CLEAN_SWIPES_CTE, SEQUENCE_CTE, EDGES_CTE, VOCAB_CTE, ROUTE_CTE)
DEV = ROUTE + (ROUTE_ARRAY_CTE, FIRST_DEVIATION_CTE)

SWIPE_TOTAL_SQL = with_ctes(*BASE, body="SELECT count(*) AS n FROM clean")
SWIPES_PER_POI_SQL = with_ctes(*BASE, body="SELECT poi, count(*) AS n FROM clean GROUP BY poi")
SWIPES_PER_CARD_SQL = with_ctes(*BASE, body="SELECT card_id, count(*) AS n FROM clean GROUP BY card_id")
POI_VOCABULARY_SQL = with_ctes(*BASE, body="SELECT DISTINCT poi FROM clean")
POI_VOCABULARY_SIZE_SQL = with_ctes(*BASE, body="SELECT count(DISTINCT poi) AS n FROM clean")
DAILY_CARD_VISITS_SQL = with_ctes(*BASE, body="""SELECT card_id, CAST(datetime AS DATE) AS date,
  count(*) AS visited_pois_count FROM clean GROUP BY 1, 2 ORDER BY card_id DESC, date""")
CARD_USAGE_REPORT_SQL = with_ctes(*BASE, body="""SELECT visited_pois_count, count(*) AS cards_count FROM (
  SELECT card_id, CAST(datetime AS DATE) AS d, count(*) AS visited_pois_count FROM clean GROUP BY 1, 2) t
GROUP BY 1 ORDER BY 1""")
CARD_PATHS_SQL = with_ctes(*BASE, body="SELECT card_id, list(poi ORDER BY datetime) AS pois FROM clean GROUP BY card_id")
CARD_TIMED_PATHS_SQL = with_ctes(*BASE, body="""SELECT card_id,
  list({'datetime': datetime, 'poi': poi} ORDER BY datetime) AS path FROM clean GROUP BY card_id""")
CARD_FIRST_POI_SQL = with_ctes(*SEQ, body="SELECT card_id, poi AS first_poi FROM seq WHERE pos = 0")
FIRST_POI_COUNTS_SQL = with_ctes(*SEQ, body="""SELECT poi AS first_poi, count(*) AS n FROM seq WHERE pos = 0
GROUP BY 1 ORDER BY n DESC, first_poi""")
TOP_FIRST_POI_SQL = with_ctes(*SEQ, body="""SELECT poi AS first_poi, count(*) AS n FROM seq WHERE pos = 0
GROUP BY 1 ORDER BY n DESC, first_poi LIMIT 1""")
PATH_EDGES_SQL = with_ctes(*SEQ, body="""SELECT card_id, pos AS step, poi AS src, next_poi AS dst
FROM seq WHERE next_poi IS NOT NULL""")
COMPLETE_POI_PAIRS_SQL = with_ctes(*SEQ, VOCAB_CTE, body="""SELECT a.poi AS src, b.poi AS dst, CAST(0 AS BIGINT) AS cnt
FROM vocab a, vocab b""")
MATRIX_CTE = """matrix AS (SELECT a.poi AS src, b.poi AS dst, coalesce(e.cnt, 0) AS cnt
  FROM vocab a CROSS JOIN vocab b LEFT JOIN edges e ON e.src = a.poi AND e.dst = b.poi)"""
TRANSITION_MATRIX_SQL = with_ctes(*SEQ, EDGES_CTE, VOCAB_CTE, MATRIX_CTE, body="SELECT * FROM matrix")
TRANSITION_MATRIX_CHECK_SQL = with_ctes(*SEQ, EDGES_CTE, VOCAB_CTE, MATRIX_CTE, body="""SELECT
  (SELECT count(*) FROM matrix) AS n_edges, (SELECT count(*) FROM vocab) AS n_pois,
  (SELECT count(*) FROM matrix) = (SELECT count(*) FROM vocab) * (SELECT count(*) FROM vocab) AS ok""")
EDGES_AVOIDING_POIS_SQL = with_ctes(*SEQ, EDGES_CTE, VOCAB_CTE, MATRIX_CTE, body="""SELECT * FROM matrix
WHERE dst NOT IN (SELECT poi FROM tour_routes WHERE route_id = 102)""")
OUTGOING_EDGES_SQL = with_ctes(*SEQ, EDGES_CTE, VOCAB_CTE, MATRIX_CTE, body="""SELECT * FROM matrix
WHERE src IN (SELECT poi FROM tour_routes WHERE route_id = 101 AND step = 0)""")
BEST_EXITS_SQL = with_ctes(*SEQ, EDGES_CTE, VOCAB_CTE, MATRIX_CTE, body="""SELECT src, dst, cnt FROM matrix
WHERE src <> dst QUALIFY row_number() OVER (PARTITION BY src ORDER BY cnt DESC, dst) = 1""")
BEST_ROUTE_REPORT_SQL = with_ctes(*ROUTE, body="SELECT CAST(step AS INTEGER) AS step, poi, score FROM route",
                                  recursive=True)
TRANSITION_COUNT_EXPORT_SQL = with_ctes(*SEQ, EDGES_CTE, body="SELECT src, dst, cnt FROM edges")
RESULT_FILES_READBACK_SQL = TRANSITION_COUNT_EXPORT_SQL
HEAVY_EDGES_SQL = with_ctes(*SEQ, EDGES_CTE, body="SELECT src, dst, cnt FROM edges WHERE cnt > 1000")
GRAPH_VIEW_TABLES_SQL = with_ctes(*ROUTE, body="""SELECT e.src, e.dst, e.cnt,
  EXISTS (SELECT 1 FROM route a JOIN route b ON b.step = a.step + 1
          WHERE a.poi = e.src AND b.poi = e.dst) AS on_route
FROM edges e""", recursive=True)
EDGE_ENDPOINT_FILTER_SQL = with_ctes(*ROUTE, body="""SELECT DISTINCT unnest([a.poi, b.poi]) AS poi
FROM route a JOIN route b ON b.step = a.step + 1 JOIN edges e ON e.src = a.poi AND e.dst = b.poi""",
                                     recursive=True)
GRAPH_NODES_SQL = with_ctes(*ROUTE, """starts AS (SELECT poi, count(*) AS n FROM seq WHERE pos = 0 GROUP BY poi)""",
                            body="""SELECT CAST(row_number() OVER (ORDER BY s.n IS NULL, s.n DESC,
    CASE WHEN s.n IS NOT NULL THEN r.poi END, r.step) - 1 AS INTEGER) AS node_id,
  r.poi, CASE WHEN s.n IS NULL THEN 1.0 ELSE log2(s.n) END AS size
FROM route r LEFT JOIN starts s ON s.poi = r.poi""", recursive=True)
NODE_PROPERTY_FILTER_SQL = with_ctes(*ROUTE, """starts AS (SELECT poi, count(*) AS n FROM seq WHERE pos = 0 GROUP BY poi)""",
                                     """nodes AS (SELECT CAST(row_number() OVER (ORDER BY s.n IS NULL, s.n DESC,
    CASE WHEN s.n IS NOT NULL THEN r.poi END, r.step) - 1 AS INTEGER) AS node_id,
  r.poi, CASE WHEN s.n IS NULL THEN 1.0 ELSE log2(s.n) END AS size
FROM route r LEFT JOIN starts s ON s.poi = r.poi)""",
                                     body="SELECT * FROM nodes WHERE size IN (0.0, 1.0)", recursive=True)
POI_NEIGHBOURHOOD_SQL = with_ctes(*SEQ, EDGES_CTE, VOCAB_CTE, """adj AS (
  SELECT DISTINCT a, b FROM (SELECT src AS a, dst AS b FROM edges UNION ALL SELECT dst, src FROM edges) t
  WHERE a <> b)""", body="""SELECT center, poi, CAST(min(hops) AS INTEGER) AS hops FROM (
  SELECT poi AS center, poi, 0 AS hops FROM vocab
  UNION ALL SELECT a, b, 1 FROM adj
  UNION ALL SELECT x.a, y.b, 2 FROM adj x JOIN adj y ON x.b = y.a) t GROUP BY 1, 2""")
ROUTE_EDGE_PAIRS_SQL = """SELECT DISTINCT route_id, src, dst FROM (
  SELECT route_id, poi AS src, lead(poi) OVER (PARTITION BY route_id ORDER BY step) AS dst
  FROM (SELECT DISTINCT route_id, step, poi FROM tour_routes) t) u WHERE dst IS NOT NULL"""

HOURLY_POI_OCCUPANCY_SQL = with_ctes(*BASE, body="""SELECT date_trunc('hour', datetime) AS timeslot, poi,
  count(*) AS original_count FROM clean GROUP BY 1, 2""")
ROUTE_DEVIATION_INDEX_SQL = with_ctes(*DEV, body="""SELECT card_id, CAST(coalesce(i, -1) AS INTEGER) AS deviation_index
FROM dev""", recursive=True)
DEVIATING_CARDS_SQL = with_ctes(*DEV, body="""SELECT card_id, CAST(i AS INTEGER) AS deviation_index
FROM dev WHERE i IS NOT NULL""", recursive=True)
CONFORMING_CARDS_SQL = with_ctes(*DEV, body="""SELECT s.card_id, list(s.poi ORDER BY s.pos) AS pois
FROM seq s JOIN dev d ON s.card_id = d.card_id WHERE d.i IS NULL GROUP BY s.card_id""", recursive=True)
CARD_DEVIATIONS_SQL = with_ctes(*DEV, body="""SELECT card_id, date_trunc('hour', datetime) AS deviation_timeslot,
  expected AS deviation_original, poi AS deviation_poi FROM dev_rows""", recursive=True)
DEVIATION_STEPS_SQL = with_ctes(*DEV, body="""SELECT card_id, coalesce(prev_poi, 'start') AS from_poi,
  poi AS dest, expected FROM dev_rows""", recursive=True)
DEVIATION_COUNTS_CTE = """dcount AS (SELECT date_trunc('hour', datetime) AS deviation_timeslot,
  expected AS deviation_original, poi AS deviation_poi, count(*) AS deviation_count FROM dev_rows GROUP BY 1, 2, 3)"""
OCCUPANCY_CTE = """occ AS (SELECT date_trunc('hour', datetime) AS timeslot, poi, count(*) AS original_count
  FROM clean GROUP BY 1, 2)"""
DELTAS_CTE = """deltas AS (SELECT d.deviation_timeslot, d.deviation_original, d.deviation_poi, d.deviation_count,
  o.original_count, o.original_count - d.deviation_count AS delta
  FROM dcount d JOIN occ o ON o.timeslot = d.deviation_timeslot AND o.poi = d.deviation_original)"""
DEVIATION_COUNTS_SQL = with_ctes(*DEV, DEVIATION_COUNTS_CTE, body="SELECT * FROM dcount", recursive=True)
ROUTE_DEVIATION_REPORT_SQL = with_ctes(*DEV, DEVIATION_COUNTS_CTE, OCCUPANCY_CTE, DELTAS_CTE,
                                       body="SELECT * FROM deltas", recursive=True)
DEVIATION_TOTALS_SQL = with_ctes(*DEV, DEVIATION_COUNTS_CTE, OCCUPANCY_CTE, DELTAS_CTE, body="""SELECT
  deviation_original, deviation_timeslot, sum(deviation_count)::BIGINT AS total_deviations
FROM deltas GROUP BY 1, 2""", recursive=True)
DEVIATION_HOUR_LABELS_SQL = with_ctes(*DEV, DEVIATION_COUNTS_CTE, OCCUPANCY_CTE, DELTAS_CTE, body="""SELECT *,
  strftime(deviation_timeslot, '%H:%M:%S') AS hour FROM deltas""", recursive=True)
FIRST_ARRIVALS_SQL = with_ctes(*BASE, body="SELECT card_id, poi, min(datetime) AS arrived FROM clean GROUP BY 1, 2")
CROWD_IN_WINDOW_SQL = with_ctes(*BASE, body="""SELECT p.probe_id, p.poi, p.probe_time, p.radius_minutes,
  (SELECT count(*) FROM clean c WHERE c.poi = p.poi
     AND c.datetime BETWEEN p.probe_time - to_minutes(p.radius_minutes)
                        AND p.probe_time + to_minutes(p.radius_minutes)) AS people
FROM crowd_probes p""")
CROWD_DIFFERENCE_REPORT_SQL = with_ctes(*DEV, """arr AS (SELECT d.card_id, d.prev_poi, d.poi AS dest, d.expected,
    (SELECT min(c.datetime) FROM clean c WHERE c.card_id = d.card_id AND c.poi = d.poi) AS arrived
  FROM dev_rows d)""", body="""SELECT a.card_id, coalesce(a.prev_poi, 'start') AS from_poi, a.dest,
  strftime(a.arrived, '%H:%M:%S') AS time,
  (CASE WHEN a.expected = 'END' THEN 0 ELSE (SELECT count(*) FROM clean c WHERE c.poi = a.expected
     AND c.datetime BETWEEN a.arrived - INTERVAL 30 MINUTE AND a.arrived + INTERVAL 30 MINUTE) END)
  - (SELECT count(*) FROM clean c WHERE c.poi = a.dest
     AND c.datetime BETWEEN a.arrived - INTERVAL 30 MINUTE AND a.arrived + INTERVAL 30 MINUTE) AS difference
FROM arr a""", recursive=True)

TOURS_CTE = """tours AS (SELECT route_id, list(poi ORDER BY step) AS stops
  FROM (SELECT DISTINCT route_id, step, poi FROM tour_routes) t GROUP BY route_id)"""
TOUR_DEV_CTE = """tdev AS (SELECT t.route_id, s.card_id,
    min(CASE WHEN s.poi <> coalesce(t.stops[s.pos + 1], 'END') THEN s.pos END) AS i
  FROM seq s CROSS JOIN tours t GROUP BY 1, 2)"""
TOUR_DEVIATION_INDEX_SQL = with_ctes(*SEQ, TOURS_CTE, TOUR_DEV_CTE, body="""SELECT route_id, card_id,
  CAST(coalesce(i, -1) AS INTEGER) AS deviation_index FROM tdev""")
TOUR_CONFORMANCE_SUMMARY_SQL = with_ctes(*SEQ, TOURS_CTE, TOUR_DEV_CTE, body="""SELECT route_id,
  CAST(coalesce(i, -1) AS INTEGER) AS deviation_index, count(*) AS cards FROM tdev GROUP BY 1, 2""")
TOUR_DEVIATION_DELTAS_SQL = with_ctes(*SEQ, TOURS_CTE, TOUR_DEV_CTE, OCCUPANCY_CTE, """trows AS (
  SELECT d.route_id, date_trunc('hour', s.datetime) AS deviation_timeslot,
         coalesce(t.stops[s.pos + 1], 'END') AS deviation_original, s.poi AS deviation_poi
  FROM tdev d JOIN seq s ON s.card_id = d.card_id AND s.pos = d.i JOIN tours t ON t.route_id = d.route_id)""",
                                      body="""SELECT g.route_id, g.deviation_timeslot, g.deviation_original,
  g.deviation_poi, g.deviation_count, o.original_count, o.original_count - g.deviation_count AS delta
FROM (SELECT route_id, deviation_timeslot, deviation_original, deviation_poi, count(*) AS deviation_count
      FROM trows GROUP BY 1, 2, 3, 4) g
JOIN occ o ON o.timeslot = g.deviation_timeslot AND o.poi = g.deviation_original""")

# The greedy route restricted to observed transitions; it stops when none is left.
OBSERVED_ROUTE_CTE = """oroute(step, poi, score, seen) AS (
  (SELECT 0, poi, CAST(NULL AS BIGINT), [poi] FROM seq WHERE pos = 0
   GROUP BY poi ORDER BY count(*) DESC, poi LIMIT 1)
  UNION ALL
  (SELECT step + 1, e.dst, e.cnt, list_append(seen, e.dst)
   FROM oroute JOIN edges e ON e.src = oroute.poi AND NOT list_contains(seen, e.dst)
   QUALIFY row_number() OVER (ORDER BY e.cnt DESC, e.dst) = 1))"""
BEST_ROUTE_OBSERVED_SQL = with_ctes(CLEAN_SWIPES_CTE, SEQUENCE_CTE, EDGES_CTE, OBSERVED_ROUTE_CTE,
                                    body="SELECT CAST(step AS INTEGER) AS step, poi, score FROM oroute",
                                    recursive=True)

SWIPE_TABLE_LOAD_SQL = with_ctes(*BASE, body="SELECT card_id, datetime, poi FROM clean")
CARD_POI_FLAGS_SQL = with_ctes(*BASE, """v AS (SELECT list(DISTINCT poi ORDER BY poi) AS pois FROM clean)""",
                               body="""SELECT c.card_id,
  list_transform(any_value(v.pois), lambda p: CAST(list_contains(list(c.poi), p) AS INTEGER)) AS features
FROM clean c CROSS JOIN v GROUP BY c.card_id""")

STREAMING_HOURLY_OCCUPANCY_SQL = HOURLY_POI_OCCUPANCY_SQL
STREAMING_DAILY_USAGE_SQL = CARD_USAGE_REPORT_SQL
STREAMING_TRANSITION_COUNTS_SQL = TRANSITION_COUNT_EXPORT_SQL
INCREMENTAL_SWIPE_UPSERT_SQL = SWIPE_TABLE_LOAD_SQL
STREAMING_DEVIATION_COUNTS_SQL = with_ctes(*SEQ, TOURS_CTE, TOUR_DEV_CTE, """trows AS (
  SELECT d.route_id, date_trunc('hour', s.datetime) AS deviation_timeslot,
         coalesce(t.stops[s.pos + 1], 'END') AS deviation_original, s.poi AS deviation_poi
  FROM tdev d JOIN seq s ON s.card_id = d.card_id AND s.pos = d.i JOIN tours t ON t.route_id = d.route_id)""",
                                           body="""SELECT deviation_timeslot, deviation_original, deviation_poi,
  count(*) AS deviation_count FROM trows WHERE route_id = 101 GROUP BY 1, 2, 3""")

TRANSITION_TRAVEL_TIMES_SQL = with_ctes(*SEQ, body="""SELECT poi AS src, next_poi AS dst, count(*) AS cnt,
  sum(epoch(next_time) - epoch(datetime)) / count(*) / 60.0 AS avg_minutes,
  max(epoch(next_time) - epoch(datetime)) / 60.0 AS max_minutes
FROM seq WHERE next_poi IS NOT NULL GROUP BY 1, 2""")
POI_HOUR_OF_DAY_PROFILE_SQL = with_ctes(*BASE, body="""SELECT poi, CAST(hour(datetime) AS INTEGER) AS hour,
  count(*) AS swipes, count(DISTINCT CAST(datetime AS DATE)) AS active_days,
  count(*) / count(DISTINCT CAST(datetime AS DATE)) AS per_active_day
FROM clean GROUP BY 1, 2""")
