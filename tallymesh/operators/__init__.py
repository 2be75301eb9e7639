"""DataFrame transformations, grouped by the kind of data they operate on."""
