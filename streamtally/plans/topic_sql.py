"""DuckDB statements of what the topic jobs return (tests compare with them)."""

from .sql_fragments import UTF8_PIECES, UTF8_WELL_FORMED, batch, declared_records, decode, epoch_ms, tokens

MESSAGE_QUARANTINE_SQL = """
SELECT topic, "partition", "offset", reason, count(*) AS copies FROM (
  SELECT m.topic, m."partition", m."offset",
         CASE WHEN c.topic IS NULL THEN 'unknown_topic'
              WHEN m."partition" < 0 OR m."partition" >= c.partitions THEN 'bad_partition'
              WHEN m."offset" < 0 THEN 'bad_offset' END AS reason
  FROM messages m LEFT JOIN topics c ON m.topic = c.topic)
WHERE reason IS NOT NULL GROUP BY ALL
"""

INGEST_MESSAGES_SQL = f"""
SELECT DISTINCT m.topic, m."partition", m."offset", m.ts, {decode('m.key')} AS key,
       {decode('m.value')} AS value,
       CASE WHEN m.value IS NULL THEN NULL ELSE try(decode(m.value)) IS NOT NULL END AS value_valid
FROM messages m JOIN topics c ON m.topic = c.topic
WHERE m."partition" >= 0 AND m."partition" < c.partitions AND m."offset" >= 0
"""

TOPIC_OFFSET_BOUNDS_SQL = f"""
SELECT topic, "partition", min("offset") AS earliest, max("offset") + 1 AS latest, count(*) AS records
FROM ({declared_records()}) GROUP BY ALL
"""

TOPIC_READ_BOUNDED_SQL = f"""
SELECT "partition", "offset", {decode('key')} AS key, {decode('value')} AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY "offset") AS rn
  FROM ({declared_records('wordfeed')})) WHERE rn <= 10000
"""

TOPIC_VALUES_SQL = f"""
SELECT "partition", "offset", {decode('value')} AS value FROM ({declared_records('chatter')})
"""

MIRROR_TOPIC_SQL = f"""
SELECT 'chatter-mirror' AS topic, {decode('key')} AS key, {decode('value')} AS value,
       "partition" AS src_partition, "offset" AS src_offset
FROM ({declared_records('chatter')})
"""

PUBLISH_LINES_STAMPED_SQL = f"""
SELECT 'lines' AS topic, 'timestamp:' || {epoch_ms('arrived')} AS key, value, arrived FROM socket_lines
"""

TOPIC_FROM_OFFSETS_SQL = f"""
WITH r AS ({declared_records('wordfeed')}),
b AS (SELECT "partition", min("offset") AS e, max("offset") + 1 AS l FROM r GROUP BY 1),
lc AS (SELECT "partition", committed_offset AS o FROM (
  SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM consumer_commits WHERE group_id = 'tally-main' AND topic = 'wordfeed') WHERE rn = 1),
s AS (SELECT b."partition", CASE WHEN lc.o IS NULL THEN b.e WHEN lc.o < b.e OR lc.o > b.l THEN NULL
                               ELSE lc.o END AS st
      FROM b LEFT JOIN lc ON b."partition" = lc."partition")
SELECT r."partition", r."offset", {decode('r.key')} AS key, {decode('r.value')} AS value
FROM r JOIN s ON r."partition" = s."partition" WHERE r."offset" >= s.st
"""

CONSUMER_LAG_SQL = f"""
WITH e AS (SELECT topic, "partition", max("offset") + 1 AS latest FROM ({declared_records()}) GROUP BY ALL),
lc AS (SELECT group_id, topic, "partition", committed_offset AS committed FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM consumer_commits) WHERE rn = 1),
j AS (SELECT lc.*, e.latest,
             CASE WHEN e.latest IS NULL THEN 'no_data' WHEN committed < 0 THEN 'unset'
                  WHEN committed > e.latest THEN 'ahead' ELSE 'ok' END AS status
      FROM lc LEFT JOIN e ON lc.topic = e.topic AND lc."partition" = e."partition")
SELECT group_id, topic, "partition", committed, latest,
       CASE WHEN status = 'ok' THEN latest - committed END AS lag, status FROM j
"""

PARTITION_SKEW_SQL = f"""
WITH d AS (SELECT topic, unnest(range(partitions))::INT AS "partition" FROM topics WHERE partitions > 0),
s AS (SELECT topic, "partition", count(*) AS records, sum(coalesce(octet_length(value), 0)) AS bytes
      FROM ({declared_records()}) GROUP BY ALL),
j AS (SELECT d.topic, d."partition", coalesce(s.records, 0) AS records, coalesce(s.bytes, 0)::BIGINT AS bytes
      FROM d LEFT JOIN s ON d.topic = s.topic AND d."partition" = s."partition")
SELECT topic, "partition", records, bytes,
       CASE WHEN sum(records) OVER (PARTITION BY topic) > 0
            THEN records / sum(records) OVER (PARTITION BY topic) ELSE 0.0 END AS share FROM j
"""

HOT_KEYS_SQL = f"""
WITH r AS ({declared_records()}),
k AS (SELECT topic, key, count(*) AS records FROM r GROUP BY ALL),
t AS (SELECT topic, count(*) AS total FROM r GROUP BY ALL)
SELECT k.topic, k.rank, k.key, k.records, k.records / t.total AS share FROM (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC NULLS LAST)::INT AS rank
  FROM k) k JOIN t ON k.topic = t.topic WHERE k.rank <= 20
"""

OFFSET_GAPS_SQL = f"""
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM ({declared_records()})),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nx FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nx - 1 AS gap_end, nx - "offset" - 1 AS missing
FROM n WHERE nx > "offset" + 1
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT struct_pack(ts := ts, key := key, value := value)) > 1 AS differs
FROM messages GROUP BY ALL HAVING count(*) >= 2
"""

LATEST_VALUE_PER_KEY_SQL = f"""
SELECT "partition", key, "offset", ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) AS rn
  FROM ({declared_records('notes')}) WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""

COMMIT_REGRESSIONS_SQL = """
WITH d AS (SELECT DISTINCT group_id, topic, "partition", committed_at, committed_offset FROM consumer_commits),
l AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                            ORDER BY committed_at, committed_offset) AS previous_offset FROM d)
SELECT * FROM l WHERE committed_offset < previous_offset
"""

_STAMPED = f"""
SELECT topic, "partition", "offset", stamp_ms, {epoch_ms('ts')} - stamp_ms AS delay_ms FROM (
  SELECT *, CASE WHEN regexp_full_match({decode('key')}, 'timestamp:-?[0-9]{{1,19}}')
                 THEN TRY_CAST(substr({decode('key')}, 11) AS BIGINT) END AS stamp_ms
  FROM ({declared_records()})) WHERE stamp_ms IS NOT NULL
"""

LATE_MESSAGES_SQL = f"SELECT * FROM ({_STAMPED}) WHERE delay_ms > 60000"

PRODUCER_DELAY_STATS_SQL = f"""
WITH s AS (SELECT topic, delay_ms,
                  count(*) OVER (PARTITION BY topic ORDER BY delay_ms
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
                  count(*) OVER (PARTITION BY topic) AS n FROM ({_STAMPED}))
SELECT topic, any_value(n) AS stamped, min(delay_ms) AS min_ms,
       min(delay_ms) FILTER (WHERE le * 100 >= 50 * n) AS p50_ms, min(delay_ms) FILTER (WHERE le * 100 >= 99 * n) AS p99_ms,
       max(delay_ms) AS max_ms, avg(delay_ms) AS mean_ms
FROM s GROUP BY topic
"""

INVALID_UTF8_MESSAGES_SQL = f"""
WITH f AS (
  SELECT topic, "partition", "offset", 'key' AS field, key AS data FROM ({declared_records()})
  UNION ALL
  SELECT topic, "partition", "offset", 'value' AS field, value AS data FROM ({declared_records()})),
bad AS (SELECT *, regexp_extract_all(hex(data), '{UTF8_PIECES}') AS pieces
        FROM f WHERE data IS NOT NULL AND try(decode(data)) IS NULL),
pos AS (SELECT *, list_position(list_transform(pieces, lambda x: regexp_full_match(x,
          '{UTF8_WELL_FORMED}+')), false) AS i FROM bad)
SELECT topic, "partition", "offset", field, octet_length(data)::INT AS bytes,
       (coalesce(list_sum(list_transform(pieces[1:i - 1], lambda x: length(x))), 0) // 2)::INT AS bad_at
FROM pos
"""

BATCH_THROUGHPUT_SQL = f"""
SELECT topic, {batch('ts')} AS batch_id, count(*) AS records,
       sum(coalesce(octet_length(value), 0))::BIGINT AS bytes,
       sum(len({tokens(decode('value'))}))::BIGINT AS tokens,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM ({declared_records()}) GROUP BY ALL
"""

STREAM_LAG_PER_INTERVAL_SQL = f"""
WITH s AS (SELECT topic, {epoch_ms('ts')} AS ms, TRY_CAST(substr({decode('key')}, 11) AS BIGINT) // 2000 AS interval_id
           FROM ({declared_records()}) WHERE regexp_full_match({decode('key')}, 'timestamp:[0-9]{{1,19}}')),
l AS (SELECT topic, interval_id, ms - 2000 * (interval_id::HUGEINT + 1) AS lag FROM s WHERE interval_id IS NOT NULL)
SELECT topic, interval_id, count(*) AS records, count(*) FILTER (WHERE lag >= 0) AS late_records,
       greatest(max(lag), 0)::BIGINT AS max_lag_ms
FROM l GROUP BY ALL
"""

CONSUMER_READ_DELAY_SQL = f"""
WITH r AS (SELECT topic, "partition", "offset", ts FROM ({declared_records()})),
e AS (SELECT topic, "partition", max("offset") + 1 AS latest FROM r GROUP BY ALL),
g AS (SELECT DISTINCT group_id, topic, "partition" FROM consumer_commits),
c AS (SELECT c.* FROM consumer_commits c JOIN e USING (topic, "partition") WHERE committed_offset BETWEEN 0 AND latest),
d AS (SELECT g.group_id, r.topic, r."partition", r."offset",
             min({epoch_ms('c.committed_at')}) - min({epoch_ms('r.ts')}) AS delay
      FROM r JOIN g USING (topic, "partition") LEFT JOIN c ON c.group_id = g.group_id AND c.topic = r.topic
        AND c."partition" = r."partition" AND c.committed_at >= r.ts AND c.committed_offset > r."offset" GROUP BY ALL)
SELECT group_id, topic, "partition", count(*) AS records, count(*) - count(delay) AS unread,
       quantile_disc(delay, 0.5) AS p50_ms, quantile_disc(delay, 0.99) AS p99_ms, max(delay) AS max_ms
FROM d GROUP BY ALL
"""

MIGRATE_TOPICS_SQL = f"""
WITH r AS (SELECT topic, "partition", "offset" FROM ({declared_records()})),
b AS (SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi, count(*) AS n FROM r GROUP BY ALL),
p AS (SELECT group_id, c.topic, c."partition", max(struct_pack(a := committed_at, o := committed_offset)).o AS pos
      FROM consumer_commits c JOIN topics t ON c.topic = t.topic WHERE c."partition" >= 0 AND c."partition" < t.partitions GROUP BY ALL),
q AS (SELECT p.*, coalesce(pos BETWEEN lo AND hi, false) AS ok, coalesce(n, 0) AS n FROM p LEFT JOIN b USING (topic, "partition"))
SELECT group_id, topic, "partition", pos AS old_position, ok AS in_range, x AS new_position, n - x AS unread FROM (
  SELECT q.*, CASE WHEN ok THEN (SELECT count(*) FROM r WHERE r.topic = q.topic AND r."partition" = q."partition" AND r."offset" < pos)
                   ELSE n END AS x FROM q)
"""

_STAMP = f"(CASE WHEN regexp_full_match({decode('key')}, 'timestamp:-?[0-9]{{1,19}}') THEN TRY_CAST(substr({decode('key')}, 11) AS BIGINT) END)"

DEVICE_SESSIONS_SQL = f"""
WITH d AS (SELECT key AS device, ts, topic, len(list_filter({tokens(decode('value'))}, lambda x: x <> '')) AS words
           FROM ({declared_records()}) WHERE key IS NOT NULL AND {_STAMP} IS NULL),
s AS (SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY device ORDER BY ts)) > 1800000000, true)::INT AS starts FROM d),
n AS (SELECT *, sum(starts) OVER (PARTITION BY device ORDER BY ts) AS session FROM s)
SELECT device, min(ts) AS started, max(ts) AS ended, count(*) AS records, count(DISTINCT topic) AS topics, sum(words)::BIGINT AS words
FROM n GROUP BY device, session
"""
