"""Fast approximate queries with known error bounds, for use when exact results are not required."""
