"""Developer scripts for checking the jobs on larger and more skewed data."""
