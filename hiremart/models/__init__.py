"""Models that enrich postings with predicted salaries, titles, skills and segments."""
