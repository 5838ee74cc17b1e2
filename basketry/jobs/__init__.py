"""Runnable jobs: each takes a session and the folder holding the tables.

``analyses`` returns result DataFrames; ``etl`` also writes outputs (and has
a command line: ``python -m basketry.jobs.etl --help``).
"""
