"""Batch jobs that read from and write to the paths they are given."""
