"""Batch jobs for a movie rental business, built on the operators package."""
