"""roadpulse: Spark jobs for vehicle telemetry and product clickstreams.

The package turns raw topic dumps and landed tables into fleet reports
(speed means, speeding sums, overheating alerts, over-speed statistics,
point-in-time enrichment) and unique-visitor reports (minute sketches,
sliding and trailing hours, daily rollups), in batch and in Structured
Streaming.  Every job is a chain of DataFrame transformations; see
``roadpulse.plans`` for the named reports and ``roadpulse.streaming`` for
the continuously running forms.
"""

__version__ = "0.1.0"
