"""Multi-stage jobs (rebuild, curate, stamp) and the query entry points."""
