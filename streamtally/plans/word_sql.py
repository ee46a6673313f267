"""DuckDB statements of what the word jobs return (tests compare with them)."""

from .sql_fragments import (REPORT_HEADER, as_long, batch, declared_records, decode, long_bytes, newest, render,
                            tokens)

_WORDFEED = declared_records("wordfeed")

# Tokens of topic wordfeed with their record's position and interval.
_TOKENS = f"""
SELECT "partition", "offset", ts, {batch('ts')} AS batch_id, unnest(toks) AS word,
       unnest(range(len(toks)))::INT AS pos
FROM (SELECT *, {tokens(decode('value'))} AS toks FROM ({_WORDFEED}))
"""

_WORDS = f"SELECT * FROM ({_TOKENS}) WHERE word <> ''"

# Newest f1:c1 counter of each row key.
_COUNTERS = newest("SELECT * FROM cells WHERE family = 'f1' AND qualifier = 'c1'::BLOB", key="row_key")

TOKENIZE_SQL = f'SELECT "partition", "offset", pos, word FROM ({_TOKENS})'

WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM ({_TOKENS}) GROUP BY word"

RUNNING_WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM ({_WORDS}) GROUP BY word"

PRINT_COUNTS_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT word, 'pair' AS style, 'pair:(' || word || ', ' || n || ')' AS line FROM c
UNION ALL SELECT word, 'tab', chr(9) || '(' || word || ', ' || n || ')' FROM c
UNION ALL SELECT word, 'plain', word || ', ' || n FROM c
"""

TOP_WORDS_SQL = f"""
SELECT * FROM (SELECT row_number() OVER (ORDER BY n DESC, word ASC)::INT AS rank, word, n
               FROM ({RUNNING_WORD_COUNT_SQL})) WHERE rank <= 100
"""

WORD_COUNT_BY_TOPIC_SQL = f"""
SELECT topic, unnest({tokens(decode('value'))}) AS word FROM ({declared_records()})
"""
WORD_COUNT_BY_TOPIC_SQL = f"SELECT topic, word, count(*) AS n FROM ({WORD_COUNT_BY_TOPIC_SQL}) GROUP BY ALL"

BATCH_WORD_COUNT_SQL = f"SELECT batch_id, word, count(*) AS n FROM ({_TOKENS}) GROUP BY ALL"

BATCH_DISTINCT_WORDS_SQL = f"""
WITH b AS (SELECT DISTINCT {batch('ts')} AS batch_id FROM ({_WORDFEED}))
SELECT b.batch_id, count(DISTINCT t.word) AS n_words
FROM b LEFT JOIN ({_TOKENS}) t ON b.batch_id = t.batch_id GROUP BY b.batch_id
"""

APPROX_TOP_WORDS_SQL = f"""
WITH c AS ({RUNNING_WORD_COUNT_SQL})
SELECT word, n AS n_est FROM c WHERE n >= 0.001 * (SELECT sum(n) FROM c)
"""

WORD_STATISTICS_SQL = f"""
WITH w AS ({RUNNING_WORD_COUNT_SQL})
SELECT w.word, coalesce({as_long('c.value')}, 0) + w.n AS total
FROM w LEFT JOIN ({_COUNTERS}) c ON c.row_key = encode(w.word)
"""

COUNTER_HISTORY_SQL = f"""
WITH d AS (SELECT batch_id, word, count(*) AS n FROM ({_WORDS}) GROUP BY ALL)
SELECT d.batch_id, d.word, d.n,
       coalesce({as_long('c.value')}, 0)
       + sum(d.n) OVER (PARTITION BY d.word ORDER BY d.batch_id ROWS UNBOUNDED PRECEDING) AS total
FROM d LEFT JOIN ({_COUNTERS}) c ON c.row_key = encode(d.word)
"""

FIRST_SEEN_WORDS_SQL = f"""
WITH d AS (SELECT batch_id, word, count(*) AS n FROM ({_WORDS}) GROUP BY ALL)
SELECT word, batch_id AS first_batch, n AS n_first FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY batch_id) AS rn FROM d) WHERE rn = 1
"""

WINDOWED_WORD_COUNTS_SQL = f"""
SELECT (date_trunc('hour', ts AT TIME ZONE 'UTC')) AT TIME ZONE 'UTC' AS window_start, word, count(*) AS n
FROM ({_WORDS}) GROUP BY ALL
"""

REPORT_AT_BATCH_SQL = f"""
WITH b AS (SELECT max(batch_id) AS b FROM ({_WORDS})),
t AS (SELECT encode(w.word) AS row_key, 'c1'::BLOB AS qualifier,
             unhex(lpad(hex((coalesce({as_long('c.value')}, 0) + w.n)::BIGINT), 16, '0')) AS value
      FROM (SELECT word, count(*) AS n FROM ({_WORDS}) WHERE batch_id <= (SELECT b FROM b) GROUP BY word) w
      LEFT JOIN ({_COUNTERS}) c ON c.row_key = encode(w.word)),
f AS ({newest("SELECT * FROM cells WHERE family = 'f1'", key="row_key, qualifier")}),
cols AS (SELECT coalesce(f.row_key, t.row_key) AS row_key, coalesce(f.qualifier, t.qualifier) AS qualifier,
                coalesce(t.value, f.value) AS value
         FROM f FULL JOIN t ON f.row_key = t.row_key AND f.qualifier = t.qualifier)
SELECT (SELECT b FROM b) AS batch_id, 'timestamp:' || (((SELECT b FROM b) + 1) * 2000) AS key,
       {REPORT_HEADER} || coalesce(string_agg({decode('row_key')} || ':' || {render('value')} || chr(10), ''
                                              ORDER BY row_key, qualifier), '') AS message
FROM cols HAVING (SELECT b FROM b) IS NOT NULL
"""

TABLE_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (
  SELECT unnest({tokens(decode('value'))}) AS word
  FROM ({newest("SELECT * FROM cells WHERE family = 'f2' AND qualifier = 'c1'::BLOB", key="row_key")}))
GROUP BY word
"""

SOCKET_WORD_COUNT_SQL = f"""
SELECT epoch_us(arrived) // 2000000 AS batch_id, word, count(*) AS n
FROM (SELECT arrived, unnest({tokens('value')}) AS word FROM socket_lines) GROUP BY ALL
"""

TOPIC_ECHO_SQL = f"""
SELECT "partition", "offset",
       'pair:(' || coalesce({decode('key')}, 'null') || ', ' || coalesce({decode('value')}, 'null') || ')' AS line
FROM ({declared_records('chatter')})
"""

TOPIC_POLL_SQL = f"""
SELECT "partition", "offset", ts, {decode('key')} AS key, {decode('value')} AS value FROM ({_WORDFEED})
"""

# The batch form states the same totals as the main job.
WORD_TOTALS_SQL = WORD_STATISTICS_SQL

WORD_COLLOCATIONS_SQL = f"""
WITH t AS (SELECT list_filter({tokens(decode('value'))}, lambda x: x <> '') AS t FROM ({_WORDFEED})),
p AS (SELECT t[i] AS first, t[i + 1] AS second FROM (SELECT t, unnest(range(1, len(t))) AS i FROM t)),
c AS (SELECT first, second, count(*) AS n FROM p GROUP BY ALL)
SELECT first, second, n,
       n::DOUBLE * sum(n) OVER () / (sum(n) OVER (PARTITION BY first) * sum(n) OVER (PARTITION BY second)) AS lift FROM c
"""

_EARLIER = newest("SELECT * FROM counter_exports WHERE family = 'f1' AND qualifier = 'c1'::BLOB", key="row_key")

COUNTER_DRIFT_SQL = f"""
WITH n AS (SELECT encode(word) AS row_key, n FROM ({RUNNING_WORD_COUNT_SQL})),
k AS (SELECT row_key FROM n UNION SELECT row_key FROM ({_COUNTERS}) UNION SELECT row_key FROM ({_EARLIER})),
v AS (SELECT k.row_key,
             CASE WHEN c.row_key IS NULL THEN 0 WHEN octet_length(c.value) = 8 THEN {as_long('c.value')} END AS counter,
             CASE WHEN e.row_key IS NULL THEN 0 WHEN octet_length(e.value) = 8 THEN {as_long('e.value')} END
             + coalesce(n.n, 0) AS expected
      FROM k LEFT JOIN ({_COUNTERS}) c ON c.row_key = k.row_key
      LEFT JOIN ({_EARLIER}) e ON e.row_key = k.row_key LEFT JOIN n ON n.row_key = k.row_key)
SELECT * FROM v WHERE counter IS NULL OR expected IS NULL OR counter <> expected
"""

COUNTER_COMPACTION_SQL = f"""
WITH f AS ({newest("SELECT * FROM cells")}),
t AS (SELECT encode(word) AS row_key, 'f1' AS family, 'c1'::BLOB AS qualifier, total FROM ({WORD_STATISTICS_SQL}))
SELECT coalesce(f.row_key, t.row_key) AS row_key, coalesce(f.family, t.family) AS family,
       coalesce(f.qualifier, t.qualifier) AS qualifier,
       CASE WHEN t.total IS NULL THEN f.value ELSE {long_bytes('t.total')} END AS value,
       (SELECT max(batch_id) FROM ({_WORDS})) AS last_batch
FROM f FULL JOIN t ON f.row_key = t.row_key AND f.family = t.family AND f.qualifier = t.qualifier
"""

REPORT_CHANGES_SQL = f"""
WITH h AS (SELECT batch_id, encode(word) AS row_key, 'c1'::BLOB AS qualifier, total::VARCHAR AS value FROM ({COUNTER_HISTORY_SQL})),
b AS (SELECT min(batch_id) AS batch_id FROM h),
f AS ({newest("SELECT * FROM cells WHERE family = 'f1'", key="row_key, qualifier")}),
c AS (SELECT * FROM h UNION ALL
      SELECT b.batch_id, row_key, qualifier, {render('value')} FROM f, b
      WHERE b.batch_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM h WHERE h.batch_id = b.batch_id AND h.row_key = f.row_key AND h.qualifier = f.qualifier))
SELECT batch_id, row_key, qualifier, {decode('row_key')} || ':' || value || chr(10) AS line FROM c
"""
