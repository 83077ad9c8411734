"""Registry-agnostic DataFrame transformations."""
