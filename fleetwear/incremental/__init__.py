"""Incrementally maintained tables that handle late-arriving data by recomputing only the affected rows."""
