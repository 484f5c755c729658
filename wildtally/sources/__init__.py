"""Readers for the stored tables and for raw CSV, XLSX and KML files."""
