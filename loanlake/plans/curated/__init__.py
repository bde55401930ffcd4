"""Incrementally maintained tables: upserts, history tracking and compaction."""
