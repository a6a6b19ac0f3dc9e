"""marquee: a Spark-native ETL library for messy film-catalogue data.

It turns three raw sources -- encyclopedia infobox records (ragged JSON),
a film metadata export (all-text CSV columns) and a large user rating log --
into clean analytical tables: typed wiki films, typed metadata, a reconciled
31-column film table, per-film rating counts and a loaded ratings table.

Every step is a lazy DataFrame transformation executed by Spark; the package
layout follows the data flow:

* ``marquee.sources``   -- readers for the raw sources (Parquet, JSON, CSV).
* ``marquee.functions`` -- column expressions: free-text money, dates,
  durations, ids, JSON cells and strict casts.
* ``marquee.operators`` -- reusable DataFrame -> DataFrame operators: record
  filtering and key merging, keep-first deduplication, profiling, source
  reconciliation, rating aggregation and row sampling.
* ``marquee.plans``     -- the film-catalogue jobs built from the operators.
* ``marquee.sinks``     -- table writers with load metrics.
* ``marquee.streaming`` -- incremental, checkpointed loads of the rating log.
* ``marquee.queries``   -- named report and job entry points taking
  ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
