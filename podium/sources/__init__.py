"""Reading landed and stored tables, and publishing tables."""
