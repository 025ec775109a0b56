"""Batch jobs: read exports or tables, apply the plans and write the results."""
