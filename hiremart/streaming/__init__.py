"""Streaming jobs that keep the warehouse and marts up to date. Late data is never dropped."""
