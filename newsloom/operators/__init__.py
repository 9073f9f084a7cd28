"""Storage-agnostic DataFrame transformations that compose with ``DataFrame.transform``."""
