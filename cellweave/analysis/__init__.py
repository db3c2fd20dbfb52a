"""Profiling, workload analysis, auditing and estimation for expensive matrix products."""
