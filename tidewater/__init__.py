"""tidewater: batch and streaming data jobs expressed as Spark DataFrame plans.

The package is organised by role:

* ``functions``  – column expressions (text normalisation, number parsing,
  transaction JSON encoding and decoding).
* ``sources``    – readers and writers: text, CSV, Parquet, message topics and
  catalog tables.
* ``operators``  – DataFrame -> DataFrame transforms (word counts, grouped
  reports, threshold counts, event-time windows, the watermark replay, the
  text classifier).
* ``streaming``  – Structured Streaming jobs built on those operators.
* ``plans``      – end-to-end jobs and ready-made queries over a folder of
  input tables.
"""

__version__ = "0.1.0"
