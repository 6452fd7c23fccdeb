"""Spark jobs that measure and predict a game item's sale premium over its baseline price."""

__version__ = "0.1.0"
