"""Text, graph, classification and stream analytics as plain functions over Spark DataFrames."""

__version__ = "0.1.0"
