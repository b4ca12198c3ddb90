"""Schema definitions, raw feed readers and output tables."""
