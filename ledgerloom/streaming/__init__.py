"""Streaming of the consolidation."""
