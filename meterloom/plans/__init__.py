"""Batch jobs, each with an entry point that runs it on a directory of input tables."""
