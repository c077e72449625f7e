"""Football scouting analytics on Apache Spark.

``functions`` holds column expressions, ``operators`` DataFrame transformations, ``sources`` readers and writers,
``plans`` the batch jobs built from them, and ``streaming`` the jobs that process landing files as they arrive.
"""

__version__ = "0.1.0"
