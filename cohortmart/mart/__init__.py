"""Transformations from raw feeds to expert bookings, the member dimension and activity facts."""
