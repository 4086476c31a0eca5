"""Generic DataFrame transformations that work with any graph and vocabulary."""
