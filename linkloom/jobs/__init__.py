"""Jobs that read from and write to storage paths. Each is also a ``python -m linkloom`` subcommand.

Jobs never modify their inputs, fail if an output already exists, and clean up their own scratch tables.
"""
