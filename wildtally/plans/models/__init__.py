"""Statistical models of species, birds and localities."""
