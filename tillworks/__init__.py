"""E-commerce data ingestion, modelling, quality checks and analytics on Apache Spark."""
