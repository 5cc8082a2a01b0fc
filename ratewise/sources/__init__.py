"""Sources and sinks: typed table readers, raw record ingestion, the image store, CSV outputs."""
