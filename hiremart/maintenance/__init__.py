"""Incremental star schema maintenance between full loads: appends, updates, deletes and merges."""
