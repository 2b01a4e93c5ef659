"""Generic DataFrame operators that Spark lacks, independent of the utility's table schemas."""
