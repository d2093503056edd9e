"""Readers and writers for CSV files, stored tables and scratch space."""
