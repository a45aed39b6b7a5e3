"""Batch jobs that write to a warehouse or a directory of files. Each is safe to rerun."""
