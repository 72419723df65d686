"""DataFrame transformations, each of which processes all areas at once."""
