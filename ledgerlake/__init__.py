"""ledgerlake: PySpark jobs for a payments company's data — medallion loads, warehouse models,
data quality, drift monitoring, settlements and personal-data protection."""

__version__ = "0.1.0"
