"""Plans of the consolidation."""
