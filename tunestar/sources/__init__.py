"""Readers and writers: declared-schema input tables, raw file scans, sinks and the catalog."""
