"""Membership and engagement analytics for a term-based programme, built on PySpark."""

from cohortmart.settings import Settings

__all__ = ["Settings"]
