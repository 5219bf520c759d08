"""Whole jobs over the stored tables: the update run, the rebuild and the reports."""
