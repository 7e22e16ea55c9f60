"""Risk model scoring for orders and for the risk service's JSON requests."""
