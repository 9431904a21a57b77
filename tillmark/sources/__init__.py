"""Readers and writers: tables with declared schemas, delivered CSV files, sinks and per-batch stores."""
