"""ownerpulse: growth analytics for a connected-car owner app, written as Spark jobs.

Operators take DataFrames and return DataFrames; jobs in ``ownerpulse.plans``
read a folder of tables and compose the operators.
"""

__version__ = "0.1.0"
