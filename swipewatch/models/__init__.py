"""Fraud model training, persistence and run tracking."""
