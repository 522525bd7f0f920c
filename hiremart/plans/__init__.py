"""The build pipeline from CSV files to data marts, its audit log, and run history reports."""
