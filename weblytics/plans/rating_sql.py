"""DuckDB SQL stating what the rating reports and recommenders return.

R: rating events with a preference, one per rating id (copies are identical).
P: latest preference per (user, movie), equal times to the larger rating id.
"""

USER_CF_CHAIN = r"""
SIM AS (
  SELECT a.user_id, b.user_id AS other_id, count(*) AS n_common,
         1.0 / (1.0 + sqrt(sum((a.pref - b.pref) * (a.pref - b.pref))) / sqrt(count(*))) AS similarity
  FROM P a JOIN P b ON a.item_id = b.item_id AND a.user_id <> b.user_id GROUP BY 1, 2),
NB AS (
  SELECT user_id, rank, other_id, similarity FROM (
    SELECT user_id, other_id, similarity,
           CAST(row_number() OVER (PARTITION BY user_id
                ORDER BY round(similarity, 12) DESC, other_id) AS BIGINT) AS rank FROM SIM)
  WHERE rank <= 2),
CAND AS (
  SELECT nb.user_id, p.item_id, nb.similarity, p.pref
  FROM NB nb JOIN P p ON p.user_id = nb.other_id
  WHERE NOT EXISTS (SELECT 1 FROM P q WHERE q.user_id = nb.user_id AND q.item_id = p.item_id)),
EST AS (
  SELECT user_id, item_id, sum(similarity * pref) / sum(similarity) AS estimate
  FROM CAND GROUP BY 1, 2 HAVING count(*) >= 2)
"""

MODELS = r"""
WITH R AS (
  SELECT DISTINCT rating_id, user_id, movie_id AS item_id, pref, rated_at
  FROM rating_log WHERE pref IS NOT NULL),
counts AS (SELECT user_id, item_id, count(*) AS c FROM R GROUP BY user_id, item_id),
C AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, sum(a.c * b.c) AS n
  FROM counts a JOIN counts b USING (user_id) GROUP BY 1, 2),
S AS (
  SELECT r.user_id, c.item_b AS item_id, sum(r.pref * c.n) AS score
  FROM R r JOIN C c ON r.item_id = c.item_a GROUP BY 1, 2),
P AS (
  SELECT user_id, item_id, pref FROM (
    SELECT user_id, movie_id AS item_id, pref,
           row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating_id DESC) AS rn
    FROM rating_log WHERE pref IS NOT NULL) WHERE rn = 1),
""" + USER_CF_CHAIN

USER_VECTORS = MODELS + """
SELECT user_id, list_sort(list({'item_id': item_id, 'pref': pref})) AS prefs FROM R GROUP BY user_id"""

ITEM_POSTINGS = MODELS + "SELECT item_id, user_id, pref FROM R"

ITEM_PAIRS = MODELS + """
SELECT a.user_id, a.item_id AS item_a, b.item_id AS item_b FROM R a JOIN R b USING (user_id)"""

ITEM_COOCCURRENCE = MODELS + "SELECT item_a, item_b, n FROM C"

PARTIAL_PRODUCTS = MODELS + """
SELECT r.user_id, r.item_id AS item_a, c.item_b, r.pref * c.n AS product
FROM R r JOIN C c ON r.item_id = c.item_a"""

ITEM_CF_SCORES = MODELS + "SELECT user_id, item_id, score FROM S"

ITEM_CF_TOP_N = MODELS + """
SELECT user_id, rank, item_id, score FROM (
  SELECT user_id, item_id, score,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS BIGINT) AS rank
  FROM S WHERE NOT EXISTS (SELECT 1 FROM R WHERE R.user_id = S.user_id AND R.item_id = S.item_id))
WHERE rank <= 10"""

ITEM_NEIGHBORS = MODELS + """
SELECT item_a, rank, item_b, n FROM (
  SELECT item_a, item_b, n,
         CAST(row_number() OVER (PARTITION BY item_a ORDER BY n DESC, item_b) AS BIGINT) AS rank
  FROM C WHERE item_a <> item_b) WHERE rank <= 10"""

ITEM_CF_SCORES_RECENT_USERS = MODELS + """
SELECT user_id, item_id, score FROM S WHERE user_id IN (
  SELECT user_id FROM R WHERE rated_at >= (SELECT max(rated_at) FROM R) - INTERVAL 24 HOURS)"""

KEY_SORTED_OUTPUT = MODELS + """
SELECT CAST(item_a AS VARCHAR) || ':' || CAST(item_b AS VARCHAR) AS key, n FROM C"""

MOVIE_RATING_SUMMARY = MODELS + """
SELECT m.movie_id, m.title, count(r.rating_id) AS n_ratings, count(DISTINCT r.user_id) AS n_users,
       avg(r.pref) AS mean_pref
FROM movies m LEFT JOIN R r ON r.item_id = m.movie_id GROUP BY m.movie_id, m.title"""

DISTINCT_USERS = MODELS + "SELECT DISTINCT user_id FROM P"

USER_SIMILARITY = MODELS + "SELECT user_id, other_id, n_common, similarity FROM SIM"

USER_NEIGHBORS = MODELS + "SELECT user_id, rank, other_id, similarity FROM NB"

UNSEEN_CANDIDATES = MODELS + "SELECT DISTINCT user_id, item_id FROM CAND"

USER_CF_ESTIMATES = MODELS + "SELECT user_id, item_id, estimate FROM EST"

USER_CF_TOP_N = MODELS + """
SELECT user_id, rank, item_id, estimate FROM (
  SELECT user_id, item_id, round(estimate, 6) AS estimate,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(estimate, 6) DESC, item_id)
              AS BIGINT) AS rank
  FROM EST) WHERE rank <= 3"""

RATING_FIELDS = r"""
WITH f AS (
  SELECT file_path, line_no, line, string_split_regex(line, '[,\t]') AS f FROM rating_lines),
checked AS (
  SELECT file_path, line_no, line, f, trim(f[3], ' ' || chr(13)) AS p,
    CASE WHEN regexp_full_match(line, '[ \t\r]*') THEN 'blank'
         WHEN regexp_matches(line, '^[ \t\r]*#') THEN 'comment'
         WHEN len(f) < 3 THEN 'fields'
         WHEN NOT regexp_full_match(f[1], '-?[0-9]{1,18}') THEN 'user'
         WHEN NOT regexp_full_match(f[2], '-?[0-9]{1,18}') THEN 'item'
         WHEN NOT regexp_full_match(trim(f[3], ' ' || chr(13)),
                                    '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'pref'
    END AS reason
  FROM f),
scan AS (
  SELECT file_path, line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id,
         CAST(p AS DOUBLE) AS pref
  FROM checked WHERE reason IS NULL)
"""

RATINGS_SCAN = RATING_FIELDS + "SELECT file_path, line_no, user_id, item_id, pref FROM scan"

RATING_LINE_QUARANTINE = RATING_FIELDS + """
SELECT file_path, line_no, line, reason FROM checked WHERE reason IS NOT NULL"""

PREFERENCE_TABLE = RATING_FIELDS + """
SELECT user_id, item_id, pref FROM (
  SELECT user_id, item_id, pref,
         row_number() OVER (PARTITION BY user_id, item_id ORDER BY file_path DESC, line_no DESC) AS rn
  FROM scan) WHERE rn = 1"""

RECOMMENDER_HOLDOUT_JOB = """
WITH rated AS (SELECT DISTINCT * FROM rating_log WHERE pref IS NOT NULL),
cut AS (SELECT max(rated_at) - INTERVAL 7 DAYS AS since FROM rated),
R AS (
  SELECT rating_id, user_id, movie_id AS item_id, pref, rated_at FROM rated WHERE rated_at < (SELECT since FROM cut)),
T AS (
  SELECT DISTINCT user_id, movie_id AS item_id FROM rated t
  WHERE rated_at >= (SELECT since FROM cut) AND user_id IN (SELECT user_id FROM R)
    AND NOT EXISTS (SELECT 1 FROM R WHERE R.user_id = t.user_id AND R.item_id = t.movie_id)),
counts AS (SELECT user_id, item_id, count(*) AS c FROM R GROUP BY user_id, item_id),
C AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, sum(a.c * b.c) AS n
  FROM counts a JOIN counts b USING (user_id) GROUP BY 1, 2),
S AS (
  SELECT r.user_id, c.item_b AS item_id, sum(r.pref * c.n) AS score
  FROM R r JOIN C c ON r.item_id = c.item_a GROUP BY 1, 2),
P AS (
  SELECT user_id, item_id, pref FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating_id DESC) AS rn FROM R)
  WHERE rn = 1),
""" + USER_CF_CHAIN + """,
made AS (
  SELECT 'item_cf' AS method, user_id, item_id,
         row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank
  FROM S WHERE NOT EXISTS (SELECT 1 FROM R WHERE R.user_id = S.user_id AND R.item_id = S.item_id)
  UNION ALL
  SELECT 'user_cf', user_id, item_id,
         row_number() OVER (PARTITION BY user_id ORDER BY round(estimate, 6) DESC, item_id) FROM EST),
hits AS (
  SELECT method, count(*) AS recommended, count(T.item_id) AS hits
  FROM made LEFT JOIN T USING (user_id, item_id)
  WHERE rank <= CASE method WHEN 'item_cf' THEN 10 ELSE 3 END AND user_id IN (SELECT user_id FROM T) GROUP BY method),
tested AS (SELECT count(DISTINCT user_id) AS users, count(*) AS test_pairs FROM T)
SELECT m.method, users, test_pairs, coalesce(recommended, 0) AS recommended, coalesce(hits, 0) AS hits,
       hits / nullif(recommended, 0) AS precision, coalesce(hits, 0) / nullif(test_pairs, 0) AS recall
FROM (VALUES ('item_cf'), ('user_cf')) m(method) LEFT JOIN hits USING (method), tested"""

# The exact pairs; the search by signatures may miss a few.
SIMILAR_RATER_CANDIDATES = """
WITH rated AS (SELECT DISTINCT user_id, movie_id FROM rating_log WHERE pref IS NOT NULL),
sizes AS (SELECT user_id, count(*) AS movies FROM rated GROUP BY user_id HAVING movies >= 5),
pairs AS (
  SELECT a.user_id, b.user_id AS other_id, count(*) AS n_common
  FROM rated a JOIN rated b ON a.movie_id = b.movie_id AND a.user_id < b.user_id GROUP BY ALL)
SELECT p.user_id, other_id, n_common, n_common / (u.movies + o.movies - n_common) AS jaccard
FROM pairs p JOIN sizes u ON p.user_id = u.user_id JOIN sizes o ON other_id = o.user_id
WHERE n_common / (u.movies + o.movies - n_common) >= 0.4"""
