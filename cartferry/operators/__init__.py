"""Migration business rules, implemented as DataFrame transformations."""
