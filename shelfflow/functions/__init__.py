"""Scalar column expressions and driver-side calendar helpers."""
