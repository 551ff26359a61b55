"""Readers and writers: trip messages, trip files, result messages, result table, topics."""
