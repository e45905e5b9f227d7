"""Readers and writers: landed drops, partitioned tables and sinks."""
