"""DuckDB SQL stating what each word-count report returns (views named as tables)."""

TOKENS = r"""
WITH ws AS (
  SELECT doc_path, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM text_lines),
ws_tokens AS (
  SELECT doc_path, line_no, CAST(unnest(generate_series(0, len(toks) - 1)) AS BIGINT) AS pos,
         unnest(toks) AS word FROM ws),
sp AS (
  SELECT doc_path, line_no,
    CASE WHEN line = '' THEN ['']
         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines),
sp_tokens AS (
  SELECT doc_path, line_no, CAST(unnest(generate_series(0, len(toks) - 1)) AS BIGINT) AS pos,
         unnest(toks) AS word FROM sp)
"""

WHITESPACE_TOKENS = TOKENS + "SELECT doc_path, line_no, pos, word FROM ws_tokens"

SPACE_TOKENS = TOKENS + "SELECT doc_path, line_no, pos, word FROM sp_tokens"

WORD_COUNT = TOKENS + "SELECT word, count(*) AS n FROM ws_tokens GROUP BY word"

WORD_COUNT_RANKED = TOKENS + "SELECT word, count(*) AS n FROM sp_tokens GROUP BY word ORDER BY n DESC"

TOP_WORDS = TOKENS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS BIGINT) AS rank, word, n
FROM (SELECT word, count(*) AS n FROM ws_tokens GROUP BY word)
ORDER BY n DESC, word LIMIT 100"""

WORD_COUNT_PER_DOCUMENT = TOKENS + """
SELECT doc_path, word, count(*) AS n FROM ws_tokens GROUP BY doc_path, word"""

KEYED_TEXT_SINK = TOKENS + """
SELECT word || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM ws_tokens GROUP BY word"""

# The lower-case words of every line. DuckDB's lower() changes single characters, so final sigma
# and the dotted I are spelled out.
_LOWER_WORDS = r"""list_transform(regexp_extract_all({0}, '[\p{{L}}\p{{M}}\p{{N}}]+'),
         lambda w: lower(replace(regexp_replace(w, '([\p{{L}}\p{{M}}])Σ$', '\1ς'), 'İ', 'i̇')))"""

CORPUS_WORDS = f"""
WITH line_words AS (SELECT doc_path, {_LOWER_WORDS.format("line")} AS words FROM text_lines),
counts AS (
  SELECT doc_path, word, count(*) AS n FROM (SELECT doc_path, unnest(words) AS word FROM line_words) GROUP BY ALL),
df AS (SELECT word, count(*) AS df FROM counts GROUP BY word)"""

DOCUMENT_KEYWORDS = CORPUS_WORDS + """,
weighted AS (
  SELECT doc_path, word, n, round(n * ln((SELECT count(DISTINCT doc_path) FROM counts) / df), 6) AS weight
  FROM counts JOIN df USING (word)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY doc_path ORDER BY weight DESC, word) AS rank FROM weighted)
SELECT doc_path, rank, word, n, weight FROM ranked WHERE rank <= 10"""

WORD_PAIRS = CORPUS_WORDS + """,
pairs AS (
  SELECT words[i] AS first_word, words[i + 1] AS second_word, count(*) AS n
  FROM (SELECT words, unnest(range(1, len(words))) AS i FROM line_words) GROUP BY ALL),
totals AS (
  SELECT *, sum(n) OVER (PARTITION BY first_word) AS f, sum(n) OVER (PARTITION BY second_word) AS s,
         sum(n) OVER () AS every FROM pairs),
cells AS (
  SELECT *, unnest([n, f - n, s - n, every - f - s + n]) AS seen,
    unnest([f / every * s, f / every * (every - s), (every - f) / every * s, (every - f) / every * (every - s)]) AS expected
  FROM totals)
SELECT first_word, second_word, any_value(n) AS n,
       2 * sum(CASE WHEN seen > 0 THEN seen * ln(seen / expected) ELSE 0 END) AS ratio
FROM cells WHERE n > f / every * s GROUP BY first_word, second_word HAVING ratio >= 10.83"""

TITLE_SEARCH_JOB = CORPUS_WORDS + f""",
sizes AS (SELECT doc_path, sum(n) AS len FROM counts GROUP BY doc_path),
corpus AS (SELECT count(*) AS docs, avg(len) AS mean FROM sizes),
title_words AS (SELECT movie_id, unnest(list_distinct({_LOWER_WORDS.format("title")})) AS word FROM movies),
scores AS (
  SELECT movie_id, doc_path,
    round(sum(ln(1 + (docs - df + 0.5) / (df + 0.5)) * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * len / mean))), 6) AS score
  FROM title_words JOIN counts USING (word) JOIN df USING (word) JOIN sizes USING (doc_path), corpus GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, doc_path) AS rank FROM scores)
SELECT movie_id, rank, doc_path, score FROM ranked WHERE rank <= 10"""
