"""Shop reports, implemented as DataFrame transformations."""
