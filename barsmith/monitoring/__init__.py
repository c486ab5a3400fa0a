"""Data and model monitoring: profiling, drift detection and prediction quality."""
