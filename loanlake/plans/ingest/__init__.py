"""Jobs that ingest delivered files, documents and API replies into bronze tables."""
