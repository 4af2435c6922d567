"""Find the postal areas (pincodes) where demand for an identity service is unusually high.

``functions`` contains column expressions, ``operators`` generic DataFrame transformations, ``sources`` readers
and writers, ``plans`` the batch jobs and ``streaming`` the jobs that process deliveries as they arrive.
"""

__version__ = "0.2.0"
