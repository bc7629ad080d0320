"""Spark-native analytics for cell-culture manufacturing data.

The package turns raw plant tables (reactor and machine telemetry, batch
records and their children, contamination alerts, the audit trail and logged
training exercises) into validated layers, process and quality metrics,
batch records, checksums and model outputs.

Layout:

* ``sources``   - table schemas, readers, bronze landing and a versioned
                  table store on a shared folder.
* ``functions`` - column expressions shared by the operators (data rules,
                  specification checks, bands, digests).
* ``operators`` - pure ``DataFrame -> DataFrame`` functions, one per query.
* ``models``    - feature building, the isolation forest, the yield model,
                  metrics and the model store.
* ``streaming`` - Structured Streaming versions of the landing, validation
                  and rollup jobs.
* ``plans``     - runnable jobs ``(spark, folder) -> DataFrame`` that read the
                  plant tables from a folder and wire operators together.
"""

__version__ = "0.1.0"
