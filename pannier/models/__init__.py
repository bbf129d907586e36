"""Predictive models. Each is a table of counts and ratios, so training is an aggregation and inference is a join."""

from datetime import datetime

# Default train/test split: models train on trips that started before this time and predict the rest.
DEFAULT_CUTOFF = datetime(2024, 5, 18)
