"""Match quality metrics for activity-to-member linking, and recovery of missed matches."""
