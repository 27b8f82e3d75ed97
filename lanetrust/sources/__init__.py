"""Readers and writers: input tables, the landing folder, the warehouse and databases."""
