"""Reading and writing data: input tables, lake zones and catalog tables."""
