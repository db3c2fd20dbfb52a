"""Exact matrix operators that take and return DataFrames of cells; see ``operators.cells``."""
