"""Walk-forward training, baselines, scoring with registered models, and promotion."""
