"""DataFrame-to-DataFrame transformations: validation, reshaping, vault, analytics."""
