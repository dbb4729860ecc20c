"""Column expressions shared by the jobs: money measures, calendar, text."""
