"""A sales data mart for a business-to-business marketplace, built and queried with PySpark."""

__version__ = "0.1.0"
