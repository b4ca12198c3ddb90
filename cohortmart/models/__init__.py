"""Predictions and recommendations for staff. Models train on historical data and score later data.

No model uses gender or ethnicity.
"""
