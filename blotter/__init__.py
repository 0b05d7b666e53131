"""Incident analytics on Spark: batch reports, district comparisons, hotspots and alert streams.

The package is organised by role:

- ``blotter.functions``: column expressions (time parsing, flags, rates, JSON, text decoding).
- ``blotter.sources``: readers and writers (tables, raw export lines, the incident topic, stores).
- ``blotter.operators``: DataFrame to DataFrame building blocks (counts, rates, joins, windows,
  burst alerts, hotspots, revisions, stored-alert analysis).
- ``blotter.streaming``: Structured Streaming jobs over the incident topic.
- ``blotter.plans``: end-to-end jobs that read named tables from a folder and return a result.
"""

__version__ = "0.1.0"
