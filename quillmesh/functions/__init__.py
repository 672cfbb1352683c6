"""Column expressions that require no shuffle and work on both batch and streaming DataFrames."""
