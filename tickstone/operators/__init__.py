"""Parameterized DataFrame-to-DataFrame operators with no hard-coded metric names or paths."""
