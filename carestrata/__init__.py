"""Bronze, silver and gold tables for hospital readmission, provider and regional spending feeds."""

__version__ = "0.2.0"
