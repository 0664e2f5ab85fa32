"""Sources of the consolidation."""
