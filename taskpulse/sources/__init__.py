"""Readers and writers at the edges: tables, trace files, logs, topics and the metrics store."""
