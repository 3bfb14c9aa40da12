"""Structured Streaming jobs that keep audit tables current as rows arrive.

Each job reads a folder of table files as a stream, keeps its state in the
checkpoint folder it is given, and writes a changelog partitioned by
micro-batch id.  A micro-batch replayed after a failure overwrites its own
partition, so stopping and restarting a job never counts a row twice.
The current table is the latest version of each key in the changelog.
"""
