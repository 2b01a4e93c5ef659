"""Shared test data builders and brute-force reference implementations."""
