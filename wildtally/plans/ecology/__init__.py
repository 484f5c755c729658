"""Jobs that analyse species trends, spatial distribution and co-occurrence."""
