"""Domain-independent DataFrame operators. All stay distributed under key skew."""
