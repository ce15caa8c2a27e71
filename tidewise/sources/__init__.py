"""Readers and writers: CSV zones, topics, JSON documents, text reports, tables."""
