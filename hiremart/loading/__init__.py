"""Load CSV deliveries into the star schema, either failing on or quarantining invalid records."""
