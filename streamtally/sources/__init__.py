"""Readers and writers: tables, topic streams, line streams and topic sinks."""

from .tables import Tables, read_table

__all__ = ["Tables", "read_table"
           ]
