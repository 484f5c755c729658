"""Batch jobs.

Each job consists of a DataFrame transformation and a ``run_`` entry point that applies it to the tables
in a data directory and writes any outputs.
"""
