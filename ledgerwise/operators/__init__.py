"""DataFrame -> DataFrame operators: ingest, reports, entries, edits, ordering."""
