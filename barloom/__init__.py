"""barloom: keyed daily-bar analytics on Spark.

Landed vendor bars become a clean bar table, then a technical-indicator panel,
then profiles, model-ready features, supervised samples, per-series forecasts
with walk-forward backtests, and error and attribution reports. Every step is a
plain ``DataFrame -> DataFrame`` function, so steps compose with
``DataFrame.transform`` and Catalyst plans the whole chain at once.
"""

__version__ = "0.1.0"

import sys as _sys


def _ship_by_value() -> None:
    """Pickle this package's functions by value so Python workers need no install.

    Grouped passes hand library functions to Python workers; shipping them by
    value works whether or not the package is installed on the executors.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(_sys.modules[__name__])


_ship_by_value()
