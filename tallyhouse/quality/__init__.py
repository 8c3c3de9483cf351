"""Data quality checks for feeds and tables. Each returns violations, so valid input yields no rows."""
