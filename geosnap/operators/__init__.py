"""Relational building blocks: snapshot selection, spatial joins and data checks."""
