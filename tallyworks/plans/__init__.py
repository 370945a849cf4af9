"""Named reports: each takes a SparkSession and the data directory, and returns a DataFrame.

Reports only connect input tables to operators. Call the operators directly for other inputs or
parameters. ``sql/`` contains a reference query for each report, which the tests compare against.
"""
