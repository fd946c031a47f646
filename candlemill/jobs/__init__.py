"""Batch jobs that write data. Each takes its inputs and output locations as arguments."""
