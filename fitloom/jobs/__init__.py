"""Batch jobs that read raw input and write output tables. Run them with ``python -m fitloom``."""
