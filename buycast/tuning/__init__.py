"""Hyperparameter search with cross-validation."""
