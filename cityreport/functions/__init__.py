"""Column helpers for time and numeric conversions."""
