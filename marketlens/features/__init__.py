"""Feature engineering on the master table: labelling, imputation, encoding, scaling and class balancing."""
