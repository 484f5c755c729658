"""Maintenance jobs that clean and update stored tables and prepare them for publication."""
