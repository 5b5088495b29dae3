"""Readers and writers: landed tables, line streams, sinks and the shared
checkpoint folder."""
