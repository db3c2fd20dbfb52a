"""Solvers, factorisations and models built on iterative sparse matrix multiplication."""
