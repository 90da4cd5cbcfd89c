"""DataFrame-to-DataFrame transformations. They do not read tables by name or publish results."""
