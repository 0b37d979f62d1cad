"""Data quality checks, profiling, reconciliation between sources and layers, and alerts."""
