"""Relational operators: routing, daily activity, features, reports, checks."""
