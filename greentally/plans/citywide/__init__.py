"""Cross-domain jobs: the full refresh, raw table quality checks and combined reports."""
