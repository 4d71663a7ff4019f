"""feedguard: validate, quarantine and report on bank transaction feeds with Spark."""

__version__ = "0.1.0"
