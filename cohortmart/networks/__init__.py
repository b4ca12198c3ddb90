"""Network analysis of members linked by shared email addresses, teams and experts."""
