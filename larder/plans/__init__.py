"""Table builds of the three layers, composed from the operators and functions."""
