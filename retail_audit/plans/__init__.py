"""Named jobs: each takes a Spark session and a folder of audit tables.

These are the entry points a scheduler runs.  Parameters that the
underlying operators take (days, stores, N) are keyword arguments with the
defaults the application uses.
"""
