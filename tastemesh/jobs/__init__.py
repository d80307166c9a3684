"""Batch jobs that read inputs and write reports and tables to an output directory."""
