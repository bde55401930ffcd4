"""Idempotent writers that are safe to rerun after an interruption."""
