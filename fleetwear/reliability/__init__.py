"""Reliability analysis: component lifetimes, failure rates and failure precursors."""
