"""Summaries and audits of the inputs and of labelled datasets."""
