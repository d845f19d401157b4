"""Jobs that ingest raw delivery files into warehouse tables."""
