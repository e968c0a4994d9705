"""Predictive maintenance for fleets of machines, on Apache Spark.

Sensor readings and event logs are aggregated into one labelled feature row per machine and 3-hour bin (`features`).
Classifiers are trained on those rows to predict which component fails (`learning`), and their predictions are
evaluated against naive baselines (`evaluation`). `plans` combines these steps into end-to-end, file-based jobs.
"""

__version__ = "0.1.0"
