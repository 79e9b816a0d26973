"""Statistical analysis of weather readings on Spark.

The package turns raw station readings into validated, deduplicated tables and
computes descriptive statistics, correlations, outlier reports, distribution
tables, hypothesis tests, regression and tree models, rule-based findings and
report tables, all as Spark DataFrame plans.

Layout:

* ``pluvio.sources``    reading, cleaning and merging the input tables
* ``pluvio.functions``  column expressions and small numeric helpers
* ``pluvio.operators``  DataFrame -> DataFrame analysis operators
* ``pluvio.plans``      jobs that read a table folder and run an analysis
* ``pluvio.streaming``  Structured Streaming ingestion and daily statistics
"""

__version__ = "0.1.0"
