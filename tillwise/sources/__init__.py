"""Read the shop's raw data and write results."""
