"""quarry: PySpark-native analytics for tables and text.

Mergeable summary statistics and column profiling, top-k rankings over tags
and words, TF-IDF, feature encoding and scaling, reproducible splits, and
distributed linear and logistic regression. Every operator takes and returns
DataFrames so Spark plans and runs the work at any scale.

Layout:

- ``quarry.sources``    table, CSV and text readers; TSV and prediction sinks
- ``quarry.functions``  column expressions (text cleaning, tokens, flags, dots)
- ``quarry.operators``  DataFrame operators (moments, profiling, ranking, TF-IDF,
                        encoding, scaling, splits, models)
- ``quarry.plans``      ready-made jobs over the catalogue tables
- ``quarry.streaming``  incremental versions of the counting jobs
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialize this package's functions by value for Python workers.

    The few operators that run pandas code inside tasks then work on
    executors where the package is not installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
