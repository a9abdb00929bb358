"""Column expressions for parsing text fields into declared types."""
