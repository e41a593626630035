"""DataFrame-to-DataFrame operators of the click aggregator.

Every operator is built from Spark SQL expressions, so it runs inside whole-
stage code generation, lets Catalyst push filters and prune columns into the
scan, and works unchanged on a stream wherever Spark allows the operation.
"""
