"""Analytical queries on skill demand, pay, opportunities and employers."""
