"""proplens: property-listing analytics as composable Spark DataFrame jobs.

The package profiles a listing feed, removes outliers, places each listing in a
state from three city lists, summarises price distributions, builds a numeric
feature table, measures correlations, compares price segments, and trains,
tunes and scores tree-ensemble price models.  Every step is a function from
DataFrames to a DataFrame, so Catalyst sees one plan per job and the rows stay
on the cluster.
"""

__version__ = "0.1.0"
