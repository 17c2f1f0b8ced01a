"""Readers and writers for dumps, graphs, rankings and tables."""
