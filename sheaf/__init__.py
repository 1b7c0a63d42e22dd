"""sheaf: Spark jobs for outline hierarchies, file and image catalogues and operations records.

Every operator is a function from DataFrames to a DataFrame built on Spark's public
DataFrame API, so Catalyst plans it and it runs distributed.  The package is laid out as

* ``sources``   - readers for outline sheets, file trees, saved service responses and archives,
                  and the sinks that write logs, reports and snapshots;
* ``functions`` - reusable Column expressions (paths, names, signatures, number formats);
* ``operators`` - the relational operators per domain (hierarchy, images, inventory,
                  monitoring, documents) plus the bucketed ordering primitives;
* ``plans``     - composite jobs that emit rename, move and delete plans;
* ``streaming`` - Structured Streaming jobs;
* ``jobs``      - one ``(spark, base_dir) -> DataFrame`` function per named query, reading
                  the Parquet tables under ``base_dir``.
"""

__all__ = ["session", "tables"]
