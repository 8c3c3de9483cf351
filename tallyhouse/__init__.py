"""A Spark sales warehouse that turns XML feeds into keyed tables, quarterly facts and reports."""

__version__ = "0.1.0"
