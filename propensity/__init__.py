"""Binary response modelling on Spark: load, profile, split, prepare, fit and evaluate."""

__version__ = "0.1.0"
