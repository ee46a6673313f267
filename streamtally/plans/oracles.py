"""What each job returns, stated as DuckDB SQL over the landed tables.

The statements read the tables as views named after them (``messages``,
``cells``, ...). Jobs whose result no SQL statement can state exactly (the
change-log merge, the sketches, the burst flags and the per-batch reports)
have no entry; their tests compare with brute-force computations instead.
"""

from . import table_sql, topic_sql, word_sql


def _collect(module) -> dict[str, str]:
    return {name[:-4].lower(): sql for name, sql in vars(module).items()
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(sql, str)}


ORACLE_SQL: dict[str, str] = {**_collect(topic_sql), **_collect(word_sql), **_collect(table_sql)}
