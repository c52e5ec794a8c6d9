"""Retirement models, fitted with MLlib on one row per set."""
