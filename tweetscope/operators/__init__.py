"""Reusable operators: relational building blocks, sketches, graphs, learning."""
