"""Quote engine on Spark: clean car-insurance quote histories, aggregate them
per customer, predict the policy options to quote and price the result."""

__version__ = "0.1.0"
