"""DataFrame transformations that neither read input paths nor write results."""
