"""platewise: restaurant and review data jobs on Apache Spark.

The package turns captured map-site pages and exported tables into typed
restaurant and review tables, cleans and filters them, gives reviewers stable
integer IDs, removes repeated reviews, loads new batches incrementally, and
builds a sparse reviewer-by-restaurant rating matrix with profiles, rankings
and data-quality reports.

Layout:
  functions/  column expressions (parsing, keys, list columns)
  sources/    readers and writers (Parquet tables, CSV exports, ledger, keywords)
  operators/  DataFrame -> DataFrame jobs (page extraction, cleaning, identity,
              matrix, reports, similarity and models)
  plans/      end-to-end jobs that read tables from a folder and write results
  streaming/  Structured Streaming jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
