"""Ready-made queries. Each takes a session and a data folder, and returns a DataFrame.

Those that store something also take ``out_dir``; without it they use a new folder in the shared
scratch space. A ``*_SQL`` constant beside a query states the same result for DuckDB, over views
named like the input tables. The tests compare the two.
"""

DEFAULT_YEAR = 2024
