"""Star schema models, implemented as pure DataFrame transformations."""
