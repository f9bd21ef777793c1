"""Loading delivered sales workbooks and margin sheets into typed tables."""
