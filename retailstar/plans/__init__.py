"""Query plans: the star, its views, the reports, checks and data jobs."""
