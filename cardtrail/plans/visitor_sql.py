"""SQL (DuckDB dialect) that states what the visitor jobs compute."""

from cardtrail.plans.swipe_sql import BASE, DEV, with_ctes

PASS_DURATION_USAGE_SQL = with_ctes(*BASE, body="""SELECT coalesce(duration, 'unknown') AS duration, visited_pois_count,
  count(*) AS cards_count FROM (
    SELECT card_id, CAST(datetime AS DATE) AS d, count(*) AS visited_pois_count FROM clean GROUP BY 1, 2) t
LEFT JOIN (SELECT card_id, max(duration) AS duration FROM passes GROUP BY 1) p USING (card_id) GROUP BY 1, 2""")

ROUTE_ADHERENCE_BY_DAY_SQL = with_ctes(*DEV, body="""SELECT date, count(*) AS cards,
  count(*) FILTER (i IS NULL) AS following_cards, count(*) FILTER (i IS NULL) / count(*) AS share
FROM (SELECT DISTINCT card_id, CAST(datetime AS DATE) AS date FROM clean) t JOIN dev USING (card_id)
GROUP BY 1""", recursive=True)

# Sets of POIs grow by one greater name at a time while one card in a hundred has them all.
POI_ASSOCIATION_RULES_SQL = with_ctes(*BASE, """seen AS (SELECT DISTINCT card_id, poi FROM clean),
n AS (SELECT count(DISTINCT card_id) AS cards FROM clean),
members(pois, card_id, size) AS (
  SELECT [poi], card_id, 1 FROM seen
  UNION ALL
  (SELECT list_append(m.pois, s.poi), m.card_id, m.size + 1
   FROM members m JOIN seen s ON s.card_id = m.card_id AND s.poi > m.pois[-1], n
   QUALIFY 100 * count(*) OVER (PARTITION BY list_append(m.pois, s.poi)) >= max(n.cards) OVER ())),
sets AS (SELECT pois, count(*) AS cards FROM members GROUP BY 1),
rules AS (
  SELECT list_filter(pois, lambda x: x <> c) AS antecedent, c AS consequent, cards
  FROM (SELECT pois, cards, unnest(pois) AS c FROM sets, (SELECT cards AS total FROM n) WHERE len(pois) > 1 AND 100 * cards >= total) t)""",
  body="""SELECT antecedent, consequent, r.cards, r.cards / a.cards AS confidence, r.cards / a.cards / (c.cards / n.cards) AS lift
FROM rules r JOIN sets a ON a.pois = r.antecedent JOIN sets c ON c.pois = [r.consequent], n""", recursive=True)

PASS_VALIDITY_AUDIT_SQL = with_ctes(*BASE, body="""SELECT * FROM (
  SELECT c.card_id, datetime, poi, CASE WHEN p.card_id IS NULL THEN 'no_pass'
    WHEN datetime < activation THEN 'not_active'
    WHEN datetime >= activation + to_days(CASE duration WHEN '24h' THEN 2 WHEN '48h' THEN 3 WHEN '72h' THEN 4 END) THEN 'expired' END AS reason
  FROM clean c LEFT JOIN passes p USING (card_id)) t WHERE reason IS NOT NULL""")

CROWD_EFFECT_ON_DEVIATION_SQL = with_ctes(*DEV, """firsts AS (SELECT card_id, poi, min(datetime) AS arrived FROM clean GROUP BY 1, 2),
decisions AS (
  SELECT s.card_id, r.stops[s.pos + 1] AS expected, f.arrived, s.poi <> r.stops[s.pos + 1] AS leaves
  FROM seq s JOIN dev d USING (card_id) JOIN firsts f ON f.card_id = s.card_id AND f.poi = s.poi, r
  WHERE s.pos < r.p AND (d.i IS NULL OR s.pos <= d.i)),
crowds AS (
  SELECT d.card_id, d.expected, d.leaves, count(c.card_id) AS people
  FROM decisions d LEFT JOIN clean c ON c.poi = d.expected AND c.card_id <> d.card_id
    AND c.datetime BETWEEN d.arrived - INTERVAL 30 MINUTE AND d.arrived + INTERVAL 30 MINUTE
  GROUP BY 1, 2, 3)""", body="""SELECT expected, people, count(*) AS decisions, count(*) FILTER (leaves) AS deviations,
  count(*) FILTER (leaves) / count(*) AS share FROM crowds GROUP BY 1, 2""", recursive=True)
