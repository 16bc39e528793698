"""DataFrame-to-DataFrame jobs: listings, matching, curation, audits, reports."""
