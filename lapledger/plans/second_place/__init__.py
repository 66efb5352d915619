"""Logistic regression model for explaining second-place finishes."""
