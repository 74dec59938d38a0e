"""Repurchase prediction on Spark: predict next-month purchases from retail invoice lines."""

__version__ = "0.1.0"
