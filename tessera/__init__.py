"""tessera: batch analytics and profile-driven ETL on Spark DataFrames.

The library is a set of composable ``DataFrame -> DataFrame`` operators
(``tessera.operators``), column expressions (``tessera.functions``), file and
table connectors (``tessera.sources``), the config-driven load pipeline
(``tessera.plans``) and its continuous form (``tessera.streaming``).
``tessera.jobs`` holds ready-made jobs over the landed HR, CRM, catalog, order,
policy and staff feeds; each takes ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
