"""Ready-made jobs. Each takes a SparkSession and a study's data folder and returns a DataFrame.

Additional settings are keyword arguments. Jobs that write data accept an ``output`` path, which defaults to
a scratch folder that exists for the lifetime of the application.
"""
