"""panelforge: audience-panel ETL and analytics on Apache Spark.

Raw tab-separated panel feeds (desktop and mobile visits, day sessions,
searches, demographics and lookups) are loaded into bronze tables with
lineage and audit columns, then joined into wide silver tables and
summarised into reports.  Every step is a DataFrame -> DataFrame function
built from Spark's own operators, so Catalyst plans the work and the same
code runs on a laptop or on a large cluster.

Sub-packages:

- ``sources``   feed schemas, delimited-file scans, quarantine, file manifests
- ``functions`` column expressions shared by many jobs
- ``operators`` enrichment joins, the either-key join, hierarchy flattening,
                sketches, graph and iterative operators
- ``plans``     the silver tables and the reports built on them
- ``sinks``     partitioned appends, table refresh, compaction, SQL files
- ``streaming`` incremental ingest and running aggregates
"""

__all__ = ["session"]
