"""Fixed schemas of every table the jobs read or write.

Readers always pass these schemas explicitly, so a landed file with a drifted
type fails loudly instead of being inferred differently.
"""

from pyspark.sql import types as T

# Raw topic records as a consumer receives them.
MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# The same records with the offsets that they get in another cluster.
MOVED_RECORDS = T.StructType([*MESSAGES.fields, T.StructField("new_offset", T.LongType())])

# Lines received on a text socket.
SOCKET_LINES = T.StructType([
    T.StructField("arrived", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# One row per cell version of the wide-column table.
CELLS = T.StructType([
    T.StructField("row_key", T.BinaryType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.BinaryType()),
    T.StructField("version", T.LongType()),
    T.StructField("value", T.BinaryType()),
])

# Cell versions with the time until which each was the newest of its column.
HISTORY = T.StructType([*CELLS.fields, T.StructField("valid_to", T.LongType())])

_VERSION = T.StructType([T.StructField("version", T.LongType()), T.StructField("value", T.BinaryType())])
_COLUMN = T.StructType([T.StructField("qualifier", T.BinaryType()),
                        T.StructField("versions", T.ArrayType(_VERSION))])
_FAMILY = T.StructType([T.StructField("family", T.StringType()),
                        T.StructField("columns", T.ArrayType(_COLUMN))])

# One record per row, nested family -> column -> versions (newest first).
ROW_SNAPSHOTS = T.StructType([
    T.StructField("row_key", T.BinaryType()),
    T.StructField("families", T.ArrayType(_FAMILY)),
])

# Change log against the cell table.
CELL_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("row_key", T.BinaryType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.BinaryType()),
    T.StructField("version", T.LongType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("delta", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
])

# Committed read positions of consumer groups.
CONSUMER_COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

# Topic catalog: partitions are numbered 0 .. partitions - 1.
TOPICS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partitions", T.IntegerType()),
    T.StructField("cleanup", T.StringType()),
    T.StructField("created", T.TimestampType()),
])

# Declared families of the cell table and the versions each keeps per column.
CELL_FAMILIES = T.StructType([
    T.StructField("family", T.StringType()),
    T.StructField("max_versions", T.IntegerType()),
])

# Clean records table written by ingestion.
RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("value_valid", T.BooleanType()),
])

# Word counts, optionally keyed by a batch id.
COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
BATCH_COUNTS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("word", T.StringType()),
    T.StructField("n", T.LongType()),
])

TABLE_SCHEMAS = {
    "messages": MESSAGES,
    "socket_lines": SOCKET_LINES,
    "cells": CELLS,
    "counter_exports": CELLS,
    "row_snapshots": ROW_SNAPSHOTS,
    "cell_changes": CELL_CHANGES,
    "consumer_commits": CONSUMER_COMMITS,
    "topics": TOPICS,
    "cell_families": CELL_FAMILIES,
}
