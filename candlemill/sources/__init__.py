"""Readers and writers: input tables, quote feeds, messages, CSV files and stored tables."""
