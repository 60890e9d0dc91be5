"""Reusable DataFrame operators of the repurchase pipeline."""
