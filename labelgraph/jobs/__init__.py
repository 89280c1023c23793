"""Ready-to-run jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder holding the Parquet tables
(``follows``, ``accounts``, ``teams``, ``edge_lines``, ``vertex_lines``,
``sweep_configs``) and returns a DataFrame.
"""
