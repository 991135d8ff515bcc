"""Skew-resistant DataFrame operators shared across jobs."""
