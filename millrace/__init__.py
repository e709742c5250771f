"""Build curated tables from files, email, database tables and event logs with Spark.

``functions`` provides column expressions and ``operators`` provides DataFrame transformations; both
are domain-agnostic. ``sources``, ``sinks`` and ``storage`` handle I/O and persistence. ``plans`` and
``streaming`` compose all of these into the reports and jobs that a data team runs.
"""

__version__ = "0.1.0"
