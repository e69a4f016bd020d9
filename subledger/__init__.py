"""Subscription revenue and payment-reliability analytics on Spark.

The package turns three append-only event logs (billing, payment and product
usage) into cleaned silver views and monthly gold marts, checks them, and
derives the headline measures a finance or growth team reads.  Every
operator is a DataFrame transformation; Spark plans, shuffles and runs it.

Subpackages:

* ``sources``   - schemas, table readers and writers, the bronze log store.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - DataFrame -> DataFrame transformations (silver, gold,
  checks, profiles, measures, event derivation, base-table preparation,
  ingestion rules, copula synthesis).
* ``plans``     - end-to-end jobs that read tables from a folder, run the
  operators and write results.
* ``streaming`` - Structured Streaming ingestion and continuously
  maintained marts.
"""

from subledger.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
