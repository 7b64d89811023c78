"""Column -> Column building blocks: JSON typing, dates, text and lookups."""
