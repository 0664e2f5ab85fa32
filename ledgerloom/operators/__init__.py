"""Operators of the consolidation."""
