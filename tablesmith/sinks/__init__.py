"""Writers: raw delimited text, ORC tables and snapshots, catalog tables."""
