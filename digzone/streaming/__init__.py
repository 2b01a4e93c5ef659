"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Rows can arrive years late and must still be counted, so no job sets a watermark. Each job stores
its checkpoints under its output directory and resumes from them when rerun with the same output.
"""
