"""Ingestion jobs for raw files: CSV exports, trait workbooks and KML study areas."""
