"""Sensor, error, component-age and label features per machine and 3-hour bin."""
