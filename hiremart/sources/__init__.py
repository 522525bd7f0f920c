"""Readers and writers for Parquet datasets, the published warehouse, CSV deliveries and exports."""
