"""Fitting, scoring, comparing and explaining forecast models."""
