"""Finishing position and points forecasts: data splits, simple baselines and random forests."""
