"""DuckDB statements of what the cell-table jobs return (tests compare with them)."""

from .sql_fragments import (FLATTEN_SNAPSHOTS, REPORT_HEADER, as_long, declared_records, decode,
                            long_bytes, newest, render, tokens)

_CELL = "row_key, family, qualifier, version, value"

# Version of the bulk puts, epoch ms (2026-03-06T00:00:00Z).
_BULK = "1772755200000"

LOAD_CELLS_SQL = f"""
WITH v AS (SELECT c.row_key, c.family, c.qualifier, c.version, max(c.value) AS value
           FROM cells c JOIN cell_families f ON c.family = f.family
           WHERE octet_length(c.row_key) > 0 GROUP BY ALL),
r AS (SELECT v.*, f.max_versions,
             row_number() OVER (PARTITION BY v.row_key, v.family, v.qualifier ORDER BY v.version DESC) AS rn
      FROM v JOIN cell_families f ON v.family = f.family)
SELECT {_CELL} FROM r WHERE rn <= max_versions
"""

CELL_QUARANTINE_SQL = f"""
SELECT c.row_key, c.family, c.qualifier, c.version, c.value,
       CASE WHEN f.family IS NULL THEN 'undeclared_family' ELSE 'empty_row_key' END AS reason, count(*) AS copies
FROM cells c LEFT JOIN cell_families f ON c.family = f.family
WHERE f.family IS NULL OR octet_length(c.row_key) = 0 GROUP BY ALL
"""

CLEAN_TABLE_SQL = """
SELECT coalesce(c.family, f.family) AS family, f.family IS NOT NULL AS declared,
       coalesce(c.n, 0) AS cells_before, 0::BIGINT AS cells_after
FROM (SELECT family, count(*) AS n FROM cells GROUP BY family) c FULL JOIN cell_families f ON c.family = f.family
"""

SCAN_TABLE_SQL = newest("SELECT * FROM cells")
SCAN_FAMILY_SQL = newest("SELECT * FROM cells WHERE family = 'f2'")
SCAN_COLUMN_SQL = newest("SELECT * FROM cells WHERE family = 'f2' AND qualifier = 'c1'::BLOB")
SCAN_AS_OF_SQL = newest("SELECT * FROM cells WHERE version <= 1772409600000")

TABLE_HISTORY_SQL = f"""
SELECT *, lead(version) OVER (PARTITION BY row_key, family, qualifier ORDER BY version) AS valid_to FROM (
  SELECT row_key, family, qualifier, version, max(value) AS value
  FROM (SELECT {_CELL} FROM cells UNION ALL SELECT {_CELL} FROM counter_exports UNION ALL SELECT {_CELL} FROM ({FLATTEN_SNAPSHOTS}))
  WHERE family IS NOT NULL AND qualifier IS NOT NULL AND version IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
"""

GET_ROWS_SQL = f"""
WITH v AS (SELECT row_key, family, qualifier, version, max(value) AS value FROM cells
           WHERE row_key IN (SELECT row_key FROM cell_changes) GROUP BY ALL)
SELECT {_CELL} FROM (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                                 ORDER BY version DESC) AS rn FROM v) WHERE rn <= 2
"""

FLATTEN_CELLS_SQL = FLATTEN_SNAPSHOTS

ROW_FIRST_VALUE_SQL = f"""
SELECT row_key, {decode('value')} AS text FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY family, qualifier, version DESC, value DESC) AS rn
  FROM cells) WHERE rn = 1
"""

DUMP_CELLS_SQL = f"""
SELECT *, 'row:' || chr(9) || {decode('row_key')} || ', ' || chr(9) || 'family:' || chr(9) || family || ','
          || chr(9) || ' qualifier:' || chr(9) || {decode('qualifier')} || ',' || chr(9) || 'time:' || chr(9)
          || version || ',' || chr(9) || 'value:' || value_text AS line
FROM (SELECT *, {render('value')} AS value_text FROM (SELECT DISTINCT {_CELL} FROM cells))
"""

SORT_CELLS_SQL = f"""
SELECT row_number() OVER (ORDER BY row_key, family, qualifier, value, version DESC) AS pos, {_CELL}
FROM (SELECT DISTINCT {_CELL} FROM cells)
"""

DIFF_CELLS_SQL = f"""
SELECT l.row_key, l.family, l.qualifier, {render('l.value')} AS left_value, {render('r.value')} AS right_value
FROM ({newest(FLATTEN_SNAPSHOTS)}) l JOIN ({newest("SELECT * FROM cells")}) r
  ON l.row_key = r.row_key AND l.family = r.family AND l.qualifier = r.qualifier
WHERE l.value <> r.value
"""

SNAPSHOT_CHANGES_SQL = f"""
WITH l AS ({newest(FLATTEN_SNAPSHOTS)}),
r AS ({newest("SELECT * FROM cells WHERE row_key IN (SELECT row_key FROM row_snapshots)")})
SELECT coalesce(l.row_key, r.row_key) AS row_key, coalesce(l.family, r.family) AS family,
       coalesce(l.qualifier, r.qualifier) AS qualifier,
       CASE WHEN l.row_key IS NULL THEN 'added' WHEN r.row_key IS NULL THEN 'removed' ELSE 'changed' END AS change,
       l.version AS old_version, r.version AS new_version
FROM l FULL JOIN r ON l.row_key = r.row_key AND l.family = r.family AND l.qualifier = r.qualifier
WHERE l.row_key IS NULL OR r.row_key IS NULL OR l.value IS DISTINCT FROM r.value
"""

FAMILY_STATS_SQL = f"""
WITH s AS (SELECT family, count(DISTINCT row_key) AS row_keys, count(DISTINCT (row_key, qualifier)) AS columns,
                  count(*) AS cells, sum(octet_length(value))::BIGINT AS value_bytes
           FROM (SELECT DISTINCT {_CELL} FROM cells) GROUP BY family)
SELECT coalesce(s.family, f.family) AS family, coalesce(row_keys, 0) AS row_keys, coalesce(columns, 0) AS columns,
       coalesce(cells, 0) AS cells, coalesce(value_bytes, 0) AS value_bytes, f.family IS NOT NULL AS declared,
       f.max_versions
FROM s FULL JOIN cell_families f ON s.family = f.family
"""

WIDEST_ROWS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY n_columns DESC, n_cells DESC, row_key ASC)::INT AS rank, row_key, n_columns, n_cells
  FROM (SELECT row_key, count(DISTINCT (family, qualifier)) AS n_columns, count(*) AS n_cells
        FROM (SELECT DISTINCT {_CELL} FROM cells) GROUP BY row_key)) WHERE rank <= 20
"""

VERSION_OVERFLOW_AUDIT_SQL = """
WITH v AS (SELECT DISTINCT c.row_key, c.family, c.qualifier, c.version, f.max_versions
           FROM cells c JOIN cell_families f ON c.family = f.family),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rn,
             count(*) OVER (PARTITION BY row_key, family, qualifier) AS versions FROM v)
SELECT row_key, family, qualifier, any_value(versions) AS versions, any_value(max_versions) AS max_versions,
       min(version) FILTER (WHERE rn <= max_versions) AS oldest_kept
FROM r WHERE versions > max_versions GROUP BY row_key, family, qualifier
"""

STATISTICS_REPORT_SQL = f"""
SELECT 0::INT AS part,
       {REPORT_HEADER} || coalesce(string_agg({decode('row_key')} || ':' || {render('value')} || chr(10), ''
                                              ORDER BY row_key, qualifier), '') AS message
FROM ({newest("SELECT * FROM cells WHERE family = 'f1'", key="row_key, qualifier")})
"""

_PUTS = """SELECT DISTINCT * FROM cell_changes
WHERE op = 'put' AND octet_length(row_key) > 0 AND value IS NOT NULL"""


def _upsert_newest(puts: str) -> str:
    return f"""
WITH p AS ({puts}),
b AS (SELECT {_CELL} FROM cells c WHERE NOT EXISTS (
        SELECT 1 FROM p WHERE p.row_key = c.row_key AND p.family = c.family
                          AND p.qualifier = c.qualifier AND p.version = c.version))
{newest(f"SELECT * FROM b UNION ALL SELECT {_CELL} FROM p")}
"""


PUT_STRINGS_SQL = _upsert_newest(
    f"SELECT row_key, family, qualifier, {_BULK} AS version, value FROM ({_PUTS}) WHERE family = 'f2'")

PUT_CELLS_SQL = f"""
WITH p AS (SELECT * FROM ({_PUTS}) WHERE version IS NOT NULL AND family IN (SELECT family FROM cell_families)),
b AS (SELECT {_CELL} FROM cells c WHERE family IN (SELECT family FROM cell_families) AND NOT EXISTS (
        SELECT 1 FROM p WHERE p.row_key = c.row_key AND p.family = c.family
                          AND p.qualifier = c.qualifier AND p.version = c.version)),
v AS (SELECT row_key, family, qualifier, version, max(value) AS value
      FROM (SELECT * FROM b UNION ALL SELECT {_CELL} FROM p) GROUP BY ALL),
r AS (SELECT v.*, f.max_versions,
             row_number() OVER (PARTITION BY v.row_key, v.family, v.qualifier ORDER BY v.version DESC) AS rn
      FROM v JOIN cell_families f ON v.family = f.family)
SELECT {_CELL} FROM r WHERE rn <= max_versions
"""

_WORD_COUNTS = f"""
SELECT word, count(*) AS n FROM (
  SELECT unnest({tokens(decode('value'))}) AS word FROM ({declared_records('wordfeed')})) WHERE word <> ''
GROUP BY word
"""

PUT_COUNTS_SQL = _upsert_newest(
    f"SELECT encode(word) AS row_key, 'f1' AS family, 'c1'::BLOB AS qualifier, {_BULK} AS version, "
    f"{long_bytes('n')} AS value FROM ({_WORD_COUNTS})")

INCREMENT_COUNTS_SQL = f"""
WITH nw AS ({newest("SELECT * FROM cells")}),
t AS (SELECT encode(word) AS row_key, 'f1' AS family, 'c1'::BLOB AS qualifier, n FROM ({_WORD_COUNTS}))
SELECT coalesce(nw.row_key, t.row_key) AS row_key, coalesce(nw.family, t.family) AS family,
       coalesce(nw.qualifier, t.qualifier) AS qualifier,
       CASE WHEN t.n IS NULL THEN nw.version ELSE {_BULK} END AS version,
       CASE WHEN t.n IS NULL THEN nw.value ELSE {long_bytes(f"coalesce({as_long('nw.value')}, 0) + t.n")} END AS value
FROM nw FULL JOIN t ON nw.row_key = t.row_key AND nw.family = t.family AND nw.qualifier = t.qualifier
"""

DELETE_COLUMNS_SQL = f"""
SELECT DISTINCT {_CELL} FROM cells c WHERE NOT EXISTS (
  SELECT 1 FROM cell_changes d WHERE d.op = 'delete' AND d.row_key = c.row_key AND d.family = c.family
                                 AND d.qualifier = c.qualifier)
"""

CLEAN_FAMILIES_SQL = f"SELECT DISTINCT {_CELL} FROM cells WHERE family NOT IN ('f1')"
