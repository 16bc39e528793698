"""Readers with declared schemas, loaders, snapshots, exports and ingestion."""
