"""DataFrame-to-DataFrame operators that compose with ``DataFrame.transform``.

Time-series operators take the series key columns (``keys``) and the time
column (``ts``) as parameters and never assume a single series.
"""
