"""Tests for cellweave."""
