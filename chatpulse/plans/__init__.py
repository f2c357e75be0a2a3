"""End-to-end jobs, one function of (spark, folder) each, grouped by input."""
