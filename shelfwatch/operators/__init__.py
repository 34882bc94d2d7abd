"""Generic snapshot-comparison operators (DataFrame -> DataFrame)."""
