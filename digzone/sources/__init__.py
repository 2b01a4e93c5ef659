"""Read the utility's tables and write results."""
