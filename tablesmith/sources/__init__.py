"""Readers: landed lines, delimited and ORC files, catalog views, relational sources."""
