"""Sampling, metrics, logistic models and dense networks."""
