"""Incremental classification and clustering of tabular records on Apache Spark."""
