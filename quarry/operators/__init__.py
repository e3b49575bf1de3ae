"""DataFrame-in, DataFrame-out operators composed from Spark built-ins."""
