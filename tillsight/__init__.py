"""tillsight: point-of-sale analytics on Apache Spark.

The package loads till CSV drops into a typed fact table, rebuilds daily
summaries, and answers the dashboard and analyst reports over that table. All
work is expressed as DataFrame plans so Catalyst and the cluster do the heavy
lifting; Python code only builds plans.

Sub-packages:

- ``functions``: column expressions shared by many jobs (measures, text
  folding, basket items, landing-line rules).
- ``sources``: readers for landing files, CSV folders, the fact table and saved
  report snapshots.
- ``operators``: DataFrame-to-DataFrame transformations (summaries, reports,
  trends, data quality, baskets, sketches, models).
- ``plans``: end-to-end jobs that read tables, run operators and write results,
  plus ``plans.jobs`` with one ``(spark, data_dir)`` entry point per job.
- ``streaming``: Structured Streaming versions of the load and summary jobs.
"""

__version__ = "0.1.0"
