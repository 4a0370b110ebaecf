"""The report's measures and assembly."""
