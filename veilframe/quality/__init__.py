"""Data quality checks before and after de-identification, reporting counts and keys, not values."""
