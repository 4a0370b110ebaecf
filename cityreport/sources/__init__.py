"""Connectors: declared table schemas, table loading and the report table."""
