"""Audits for issues the scorecard does not surface: bad values, duplicates, and financial or stock discrepancies."""
