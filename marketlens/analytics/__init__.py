"""DataFrame transformations that build the master table and compute business metrics from it."""
