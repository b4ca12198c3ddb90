"""Dashboard KPIs and supporting reports."""
