"""Spatial summaries of sewer and storm water assets around planned construction, on Spark."""
