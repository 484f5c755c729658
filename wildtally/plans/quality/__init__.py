"""Data quality jobs that detect errors and inconsistencies in the sightings."""
