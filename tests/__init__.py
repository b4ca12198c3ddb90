"""Tests for the library. All people, addresses and malformed values are synthetic."""
