"""DataFrame-to-DataFrame transformations. They do not write output tables."""
