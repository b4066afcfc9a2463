"""wattlake: electricity-market time-series analytics on Spark.

The package turns market report archives into typed Parquet, reads interval,
market-day and effective-dated tables for a time window, combines them with
as-of joins, version selection and gap filling, and computes plant
statistics, settlement costs, bid stacks, telemetry matches and data-quality
audits. Every operator takes and returns Spark DataFrames, so the work is
planned by Catalyst and runs on the cluster.

Sub-packages:

* ``sources``   - table specs, window scans, report ingest, archive names, CSV export
* ``functions`` - column expressions: stamp parsing, market time, type inference
* ``operators`` - DataFrame operators: dedup, versions, carry-in, as-of join,
                  time grid, resampling, reshaping
* ``plans``     - end-to-end analyses and audits over a folder of tables
* ``streaming`` - Structured Streaming forms of dedup, resampling and ingest
"""

from wattlake.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
