"""quarry: analyst workloads (SQL analytics, reshaping, profiling, cleaning,
feature scaling, statistics, chart data and business reports) as Spark jobs.

Every operator takes and returns a DataFrame (or a Column), so it composes with
``df.transform`` and leaves planning to Catalyst. Named jobs over the project's
tables live in :mod:`quarry.plans` and :mod:`quarry.streaming`.
"""

__version__ = "0.1.0"
