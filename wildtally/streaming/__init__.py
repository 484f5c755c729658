"""Structured Streaming jobs that incrementally update tables as sightings, revisions and exports arrive.

Sightings can arrive decades after their event time, so no job sets a watermark. Late data is always
processed, and results do not depend on batch boundaries or arrival order.
"""
