"""Readers and writers for feeds, result files, models and incrementally loaded tables."""
