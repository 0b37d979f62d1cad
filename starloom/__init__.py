"""A layered sales warehouse on Spark: CRM and ERP extracts in, a star schema and reports out."""

__version__ = "0.1.0"
