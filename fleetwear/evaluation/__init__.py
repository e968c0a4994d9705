"""Evaluation of predictions against actual failures."""
