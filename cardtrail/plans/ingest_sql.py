"""SQL (DuckDB dialect) that states what export cleaning and validation return.

Table ``swipe_exports(file_name, line_no, date, time, poi, u1, card_id,
activation, u2, u3, duration)`` holds the lines of one export folder.
"""

PARSED_LINES_CTE = r"""l AS (
  SELECT file_name, line_no, card_id, poi, date, time,
    CASE WHEN regexp_full_match(date, '\d{1,2}-\d{1,2}-\d{2}') THEN string_split(date, '-') END AS dp,
    CASE WHEN regexp_full_match(time, '\d{1,2}:\d{2}:\d{2}') THEN string_split(time, ':') END AS tp
  FROM swipe_exports WHERE NOT starts_with(file_name, 'processed')),
p AS (SELECT *, CAST(dp[1] AS INT) AS d, CAST(dp[2] AS INT) AS m,
    CASE WHEN CAST(dp[3] AS INT) < 69 THEN 2000 + CAST(dp[3] AS INT) ELSE 1900 + CAST(dp[3] AS INT) END AS y,
    CAST(tp[1] AS INT) AS hh, CAST(tp[2] AS INT) AS mi, CAST(tp[3] AS INT) AS ss FROM l),
v AS (SELECT *,
    coalesce(dp IS NOT NULL AND m BETWEEN 1 AND 12 AND d >= 1
             AND d <= day(last_day(make_date(y, greatest(least(m, 12), 1), 1))), false) AS dok,
    coalesce(tp IS NOT NULL AND hh BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND ss BETWEEN 0 AND 59, false) AS tok
  FROM p)"""

EXPORT_CLEANING_SQL = "WITH " + PARSED_LINES_CTE + """
SELECT file_name, line_no, card_id,
  CASE WHEN dok AND tok THEN make_timestamp(y, m, d, hh, mi, ss) END AS datetime, poi FROM v"""

EXPORT_VALIDATION_SQL = "WITH " + PARSED_LINES_CTE + r""",
r AS (SELECT file_name, line_no,
  CASE WHEN card_id IS NULL OR regexp_full_match(card_id, '\s*') THEN 'missing_card'
       WHEN poi IS NULL OR regexp_full_match(poi, '\s*') THEN 'missing_poi'
       WHEN NOT dok THEN 'bad_date'
       WHEN NOT tok THEN 'bad_time' END AS reason FROM v)
SELECT file_name, line_no, reason FROM r WHERE reason IS NOT NULL"""

EXPORT_TO_STORE_SQL = "WITH " + PARSED_LINES_CTE + r""",
ok AS (SELECT file_name, card_id, make_timestamp(y, m, d, hh, mi, ss) AS datetime, poi FROM v
  WHERE dok AND tok AND NOT regexp_full_match(card_id, '\s*') AND NOT regexp_full_match(poi, '\s*'))
SELECT card_id, datetime, poi FROM ok
QUALIFY row_number() OVER (PARTITION BY card_id, datetime ORDER BY file_name DESC, poi DESC) = 1"""

POI_NAME_REPAIR_SQL = r"""WITH spelt AS (
  SELECT poi, regexp_replace(poi, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS bare, count(*) AS lines FROM swipe_exports
  WHERE NOT starts_with(file_name, 'processed') GROUP BY 1, 2 HAVING bare <> ''),
named AS (SELECT lower(bare) AS same, bare, sum(lines) AS n FROM spelt GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY lower(bare) ORDER BY sum(lines) DESC, bare) = 1)
SELECT poi, named.bare AS name, lines FROM spelt JOIN named ON same = lower(spelt.bare)"""

SWIPE_STORE_HISTORY_SQL = """WITH held AS (
  SELECT card_id, datetime, loaded_at, max(poi) AS poi FROM swipes
  WHERE card_id IS NOT NULL AND datetime IS NOT NULL AND poi IS NOT NULL GROUP BY 1, 2, 3),
versions AS (SELECT * FROM held QUALIFY poi IS DISTINCT FROM lag(poi) OVER (PARTITION BY card_id, datetime ORDER BY loaded_at))
SELECT card_id, datetime, poi, loaded_at AS valid_from,
  lead(loaded_at) OVER (PARTITION BY card_id, datetime ORDER BY loaded_at) AS valid_to FROM versions"""
