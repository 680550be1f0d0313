"""Distributed operators: DataFrame in, DataFrame out, no column name hard-coded."""
