"""vigil: insider-risk analytics on Spark.

The library turns raw user-activity logs into a scored, ranked view of
unusual behaviour.  Every step is a plain ``DataFrame -> DataFrame``
function so that jobs can be composed, tested in isolation and run on a
cluster without change:

* ``vigil.sources``   read and clean raw logs, exports and CSV files, write results
* ``vigil.operators`` rollups, behaviour features, preprocessing, the isolation
  forest, risk tiers, evaluation and report tables
* ``vigil.plans``     end-to-end detection jobs and the incremental batch upsert
* ``vigil.streaming`` Structured Streaming versions of the rollup and scoring
* ``vigil.functions`` column expressions and helpers shared by all of the above
"""

__version__ = "0.1.0"
