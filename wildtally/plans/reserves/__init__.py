"""Jobs that spatially join sightings to reserve boundaries."""
