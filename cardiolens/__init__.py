"""cardiolens: distributed profiling, testing and classification of cardiac exam tables.

Every operator takes a DataFrame and returns a DataFrame; only fitted parameters and
small aggregate results ever reach the Spark driver.
"""

__version__ = "0.1.0"
