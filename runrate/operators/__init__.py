"""DataFrame transformations. Monetary values are returned as exact decimals.

Some operators detect hot keys or materialize a reused result, so a call may trigger a Spark job.
"""
