"""DuckDB SQL stating what the saved-stage-file reports return."""

_ID = "-?[0-9]{1,18}"
_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"

STAGE_ROWS = rf"""
WITH s AS (
  SELECT regexp_extract(file_path, '^(.*)/([^/]+)/[^/]*$', 1) AS run,
         regexp_extract(file_path, '^(.*)/([^/]+)/[^/]*$', 2) AS stage,
         string_split(line, chr(9)) AS parts
  FROM stage_lines),
two AS (SELECT run, stage, parts[1] AS k, parts[2] AS v FROM s WHERE len(parts) = 2),
step1 AS (
  SELECT run, stage, CAST(k AS BIGINT) AS a, unnest(string_split(v, ',')) AS e FROM two
  WHERE stage = 'step1' AND regexp_full_match(k, '{_ID}')
    AND regexp_full_match(v, '({_ID}:{_DEC})(,{_ID}:{_DEC})*')),
rows AS (
  SELECT run, stage, a, CAST(split_part(e, ':', 1) AS BIGINT) AS b,
         split_part(e, ':', 2) AS value_text FROM step1
  UNION ALL
  SELECT run, stage, CAST(split_part(k, ':', 1) AS BIGINT), CAST(split_part(k, ':', 2) AS BIGINT), v
  FROM two WHERE stage IN ('step2', 'step3_2')
    AND regexp_full_match(k, '{_ID}:{_ID}') AND regexp_full_match(v, '{_ID}')
  UNION ALL
  SELECT run, stage, CAST(k AS BIGINT), CAST(split_part(v, ':', 1) AS BIGINT), split_part(v, ':', 2)
  FROM two WHERE stage = 'step3_1'
    AND regexp_full_match(k, '{_ID}') AND regexp_full_match(v, '{_ID}:{_DEC}')
  UNION ALL
  SELECT run, stage, CAST(k AS BIGINT), CAST(split_part(v, ',', 1) AS BIGINT), split_part(v, ',', 2)
  FROM two WHERE stage = 'step4'
    AND regexp_full_match(k, '{_ID}') AND regexp_full_match(v, '{_ID},{_DEC}')),
tagged AS (
  SELECT run, 'matrix' AS kind, CAST(split_part(k, ':', 1) AS BIGINT) AS item_id,
         CAST(split_part(k, ':', 2) AS BIGINT) AS other_id, CAST(v AS DOUBLE) AS value
  FROM two WHERE stage IN ('step3_1', 'step3_2') AND strpos(k, ':') > 0
    AND regexp_full_match(k, '{_ID}:{_ID}') AND regexp_full_match(v, '{_ID}')
  UNION ALL
  SELECT run, 'posting', CAST(k AS BIGINT), CAST(split_part(v, ':', 1) AS BIGINT),
         CAST(split_part(v, ':', 2) AS DOUBLE)
  FROM two WHERE stage IN ('step3_1', 'step3_2') AND strpos(k, ':') = 0 AND strpos(v, ':') > 0
    AND regexp_full_match(k, '{_ID}') AND regexp_full_match(v, '{_ID}:{_DEC}'))
"""

KEYED_TEXT_SCAN = STAGE_ROWS + """
SELECT run, stage, a, b, CAST(value_text AS DOUBLE) AS value FROM rows"""

COOCCURRENCE_RELOAD = STAGE_ROWS + """
SELECT run, a AS item_a, b AS item_b, CAST(value_text AS BIGINT) AS n FROM rows WHERE stage = 'step2'"""

TAGGED_UNION = STAGE_ROWS + "SELECT run, kind, item_id, other_id, value FROM tagged"

ITEM_CF_RESUME_JOB = STAGE_ROWS + """
SELECT p.run, p.b AS user_id, m.b AS item_id,
       sum(CAST(p.value_text AS DOUBLE) * CAST(m.value_text AS BIGINT)) AS score
FROM rows p JOIN rows m ON p.run = m.run AND p.a = m.a
WHERE p.stage = 'step3_1' AND m.stage = 'step3_2'
GROUP BY p.run, p.b, m.b"""

SAVED_SCORES = STAGE_ROWS + """
SELECT a AS userid, b AS itemid, CAST(value_text AS DOUBLE) AS predictScore
FROM rows WHERE stage = 'step4'"""

SCORE_EXPORT_JOB = STAGE_ROWS + """
SELECT userid, itemid, predictScore FROM score_exports
UNION ALL
SELECT a, b, CAST(value_text AS DOUBLE) FROM rows WHERE stage = 'step4'"""

ITEM_CF_SCORES_FROM_SAVED_MATRIX = STAGE_ROWS + """,
R AS (
  SELECT DISTINCT rating_id, user_id, movie_id AS item_id, pref
  FROM rating_log WHERE pref IS NOT NULL)
SELECT m.run, r.user_id, m.b AS item_id, sum(r.pref * CAST(m.value_text AS BIGINT)) AS score
FROM R r JOIN rows m ON r.item_id = m.a
WHERE m.stage = 'step2'
GROUP BY m.run, r.user_id, m.b"""


ITEM_CF_TOP_N_FROM_SAVED_SCORES = r"""
WITH parts AS (
  SELECT regexp_extract(file_path, '^(.*)/([^/]+)/[^/]*$', 1) AS run,
         regexp_extract(file_path, '^(.*)/([^/]+)/[^/]*$', 2) AS stage, string_split(line, chr(9)) AS p
  FROM saved_run_lines),
scores AS (
  SELECT run, p[1]::BIGINT AS user_id, split_part(p[2], ',', 1)::BIGINT AS item_id,
         max(split_part(p[2], ',', 2)::DOUBLE) AS score
  FROM parts WHERE stage = 'step4' AND len(p) = 2 AND regexp_full_match(p[1], '-?[0-9]{1,18}')
    AND regexp_full_match(p[2], '-?[0-9]{1,18},[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
  GROUP BY ALL),
rated AS (
  SELECT run, split_part(p[2], ':', 1)::BIGINT AS user_id, p[1]::BIGINT AS item_id
  FROM parts WHERE stage = 'step3_1' AND len(p) = 2 AND regexp_full_match(p[1], '-?[0-9]{1,18}')
    AND regexp_full_match(p[2], '-?[0-9]{1,18}:[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
SELECT run, user_id, row_number() OVER (PARTITION BY run, user_id ORDER BY score DESC, item_id) AS rank, item_id, score
FROM scores ANTI JOIN rated USING (run, user_id, item_id)
QUALIFY rank <= 10
"""
