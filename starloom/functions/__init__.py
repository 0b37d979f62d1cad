"""Table-agnostic, row-level transformations built from native Column expressions."""
