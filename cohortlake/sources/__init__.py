"""Readers and writers: extracts, vocabulary, model tables and results."""
