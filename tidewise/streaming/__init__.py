"""Structured Streaming plumbing: topic sources and sinks, triggers, runs."""
