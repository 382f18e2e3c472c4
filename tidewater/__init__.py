"""tidewater: marketing, booking and operations analytics as Spark DataFrame jobs.

Subpackages:

* ``functions``  -- small ``Column`` helpers (predicates, text, numbers).
* ``operators``  -- reusable ``DataFrame -> DataFrame`` building blocks
  (pivot reports, rolling robust statistics, latest-version selection,
  bin packing, JSON key walks).
* ``sources``    -- readers for the raw files the jobs start from
  (preamble CSV, UTF-16 editor exports, tab-separated ad reports, paged JSON).
* ``plans``      -- the jobs themselves, one function per report or table,
  each taking ``(spark, data_dir)``.
* ``streaming``  -- Structured Streaming forms of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]


def _ship_with_functions() -> None:
    """Pickle this package's functions by value, so Python workers need no installed copy."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_functions()
