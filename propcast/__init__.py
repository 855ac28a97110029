"""propcast: market-implied player projections as Spark DataFrame jobs.

Sportsbook prices are landed as nested JSON snapshots, flattened into an
append-only offers table, paired into an over/under board, stripped of the
bookmaker's margin and inverted through Poisson, gamma and normal models into
expected statistics and fantasy points.  Every step is a ``DataFrame ->
DataFrame`` function so jobs compose with ``df.transform`` and stay inside
Catalyst's optimizer.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
