"""Utilities for truncating query plans and balancing tasks: scratch tables, skew joins and ordering."""
