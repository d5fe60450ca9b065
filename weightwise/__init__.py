"""weightwise: weighted household-survey microdata analytics on Apache Spark.

The package is organised by what a piece of code works on:

- ``functions``: ``Column -> Column`` builders for recodes, bins and ratios.
- ``operators``: ``DataFrame -> DataFrame`` estimators, ranks, crosstabs and tests.
- ``sources``: readers and writers (declared-schema tables, CSV, codebooks, SAS batches).
- ``plans``: finished analyses, one module per survey.
- ``streaming``: incremental ingest of quarterly deliveries.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
