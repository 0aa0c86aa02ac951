"""Batch jobs that write data: load stages and table maintenance."""
