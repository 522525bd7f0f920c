"""Data quality: row counts, previews and constraint checks for warehouse and incoming data."""
