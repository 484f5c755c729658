"""The eight standard reports, CSV publishing, and the suite that runs them all."""
