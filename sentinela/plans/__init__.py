"""Named jobs over a notice data folder.

Each job takes a ``SparkSession`` and the folder that holds the tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame. The jobs fix the
standard parameters of the dashboard and question views (years 2024 and
2025, segment PA, top 10 ...); the operators they call take any parameters.
"""
