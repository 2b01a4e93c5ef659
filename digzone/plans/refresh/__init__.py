"""Refresh pipeline for the project buffer table.

``tallies`` joins the buffers to the layers, ``columns`` derives the 28 summary columns from the
result, and the remaining modules define jobs that run all or part of the pipeline.
"""
