"""Model training, scoring and evaluation. Rows stay on the executors; only parameters are collected."""
