"""Jobs that store tables: ingestion, incremental fact refreshes and the gated daily run."""
