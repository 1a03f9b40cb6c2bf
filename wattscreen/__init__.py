"""Screen postcode-level electricity consumption for early signs of energy hardship using Spark."""

__version__ = "0.1.0"
