"""Jobs and reports.

Each is a function `(spark, source, ...)` that reads the warehouse directory `source` and returns a
DataFrame. Jobs that write output take a `target` directory and write each output to a subdirectory
named after it. If `target` is omitted, they use a new directory under the shared directory.
"""
