"""Turn raw registry sources into validated, analysis-ready cohorts with PySpark.

``functions`` contains column expressions, ``operators`` generic DataFrame transformations,
``sources`` readers and writers, ``plans`` the batch jobs for a hip and knee surgery registry, and
``streaming`` the jobs that update its tables incrementally.
"""

__version__ = "0.1.0"
