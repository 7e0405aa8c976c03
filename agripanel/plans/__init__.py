"""Complete jobs: each takes a session and the folder holding the source tables
and returns the resulting DataFrame."""
