"""Readers and writers: declared-schema table scans, snapshot and crosswalk scans, sinks."""
