"""Batch request serving from the catalogue and the fitted models."""
