"""Functions of the consolidation."""
