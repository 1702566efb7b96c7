"""Generic, exact join, ranking, matrix multiplication and search operations for skewed keys."""
