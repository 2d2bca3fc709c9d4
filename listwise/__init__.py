"""listwise: Spark jobs for the activity data of a to-do-list application.

The package turns the application's user, list and todo tables into a daily
activity rollup and a user dimension, computes product KPIs, validates the
source tables against their declared constraints, generates reproducible
related test data at any scale, and keeps the rollup current over a stream of
arriving todo files. Everything is expressed with DataFrame operations so that
Catalyst plans it and the work spreads over the cluster.
"""

__version__ = "0.1.0"
