"""Structured Streaming jobs: continuous ingest, live feeds, closed windows, tables kept current.

A job's progress and outputs lie in one folder.  Each micro-batch writes below its own number, so
one that is replayed after a failure or a restart replaces its own results: nothing is lost or
repeated.
"""
