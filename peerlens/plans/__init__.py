"""End-to-end jobs: each reads tables from a data directory, runs operators and returns the result.

Every job can be called as ``job(spark, data_dir)``. Jobs that write tables also take ``out_dir``,
the warehouse directory, which defaults to a new directory under ``spark.checkpoint.dir``. Jobs that
depend on the focus country, the peer group or the period also take a ``study``.
"""
