"""Jobs that write to the mart: the monthly run, its steps, and merges between runs."""
