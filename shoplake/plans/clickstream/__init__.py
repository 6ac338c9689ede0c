"""Clickstream log storage and location, session and page analytics."""
