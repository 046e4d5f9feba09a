"""Jobs: functions that take ``(spark, inputs, store_dir=None)``, wire sources to operators and return a DataFrame.

``inputs`` is the raw source directory. ``store_dir`` is the directory of materialized datasets: the jobs in
:mod:`peakledger.plans.refresh` write to it, and all other jobs read from it instead of recomputing cleaned data and
measurements. If it is omitted, they compute everything from the raw sources.
"""
