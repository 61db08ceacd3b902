"""strata: behavioural analytics and applied machine learning on Spark.

The package turns raw event logs, check-ins, cell pings, road readings, baskets,
ratings, catalogues and applicant records into engagement metrics, mobility
profiles, feature tables, fitted models and their evaluations.  Every job is a
plain function over DataFrames; Catalyst plans the work, and ``pyspark.ml``
fits the models.

Layout:

* ``strata.functions`` - column expressions shared by the jobs (parsing,
  tokenising, distances, dense numbering, running totals, hashed splits).
* ``strata.sources``   - typed readers, validation with quarantine, writers.
* ``strata.operators`` - the analytic building blocks, one module per domain.
* ``strata.plans``     - whole jobs over a folder of tables, ``(spark, dir)``.
* ``strata.streaming`` - incremental and streaming versions of the jobs.
"""

__version__ = "0.1.0"
