"""Multi-step jobs that write layers: full refresh, landing, the daily run and incremental refresh."""
