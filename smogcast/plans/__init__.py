"""Job entry points. Each job reads the input tables, writes its outputs and returns its result.

Every job takes `(spark, data_dir, workspace=None)`; see `Run` for details on the two directories.
"""
