"""Schemas, readers, the raw feed parser and table writers."""
