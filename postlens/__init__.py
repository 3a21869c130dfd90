"""postlens: validate, enrich, store and analyse social posts with Spark.

The same ``DataFrame -> DataFrame`` functions run on batch tables and on
Structured Streaming sources. Scalar rules live in :mod:`postlens.functions`
as ``Column -> Column`` expressions, table operators in
:mod:`postlens.operators`, readers and writers in :mod:`postlens.sources`,
stream jobs in :mod:`postlens.streaming`, and ready-made jobs over a folder of
tables in :mod:`postlens.plans`.
"""

__version__ = "0.1.0"
