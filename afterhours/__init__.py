"""afterhours: a PySpark library for studying a city's night-time economy from open data.

The library turns raw civic tables (police incidents, business licences, zoning and
corridor polygons, tax receipts, venue grants and bike-share trips) into the tables
behind a night-time economy report.  Everything runs as Spark DataFrame jobs:

* ``afterhours.functions``  column expressions (calendar buckets, missing-value rules,
  map projection, polygon measures and ring repair);
* ``afterhours.operators``  DataFrame operators (grid-indexed spatial joins, ordered
  deduplication, running sums, least-squares trend fitting);
* ``afterhours.sources``    declared schemas, scans and sinks;
* ``afterhours.plans``      the analyses themselves, one function per result table;
* ``afterhours.streaming``  incremental versions of two counts.
"""

__version__ = "0.1.0"
