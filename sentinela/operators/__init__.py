"""DataFrame-to-DataFrame steps over notice tables.

Each operator takes DataFrames and parameters and returns a lazy DataFrame,
so they compose with ``DataFrame.transform`` into one plan that Catalyst
optimises as a whole.
"""
