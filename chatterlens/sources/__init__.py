"""Table and topic readers, and the writers of keyed result tables."""
