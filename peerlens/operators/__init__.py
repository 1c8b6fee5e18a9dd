"""DataFrame-to-DataFrame transformations, independent of where their input is stored.

Some trigger Spark jobs eagerly: either a count to choose an execution strategy, or the steps of
an iterative algorithm.
"""
