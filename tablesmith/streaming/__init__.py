"""Structured Streaming versions of the maintained tables and alerts."""
