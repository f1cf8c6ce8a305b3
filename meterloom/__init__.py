"""Quality checks, cleaning and integration of electricity metering data on Spark.

``jobs`` contains the entry points, which read a directory of input tables and write their outputs.
``plans``, ``models`` and ``streaming`` implement the business logic, built on the skew-safe
``operators``, the column helpers in ``functions`` and the readers and writers in ``sources``.
"""

__version__ = "0.1.0"
