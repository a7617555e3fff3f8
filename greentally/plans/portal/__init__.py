"""Jobs that ingest data from an open-data portal and audit the fetch log."""
