"""Time-based splits, predictor encoding and failure classifiers."""
