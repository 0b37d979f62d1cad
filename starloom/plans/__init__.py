"""Warehouse pipelines that build the bronze, silver and gold layers from extracts and audit them."""
