"""Read-only data quality checks that show what a load will reject, drop, merge or change."""
