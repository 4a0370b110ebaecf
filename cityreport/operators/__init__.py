"""Domain-free operators on daily series."""
