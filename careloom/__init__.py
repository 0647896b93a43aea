"""Clinical ETL and data quality on Spark: transform raw health records into a validated common data model."""

__version__ = "0.1.0"
