"""edgestream: windowed analytics over labelled property-graph edge streams on Spark.

Raw records (social activity JSON, bike-trip CSV lines, exported edge tables) become
rows of one common edge layout.  Operators are plain ``DataFrame -> DataFrame``
functions built from Spark column expressions, so the same code runs on bounded
tables and on Structured Streaming inputs, and Catalyst plans every job.
"""

__version__ = "0.1.0"
