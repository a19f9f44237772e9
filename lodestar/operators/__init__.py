"""DataFrame -> DataFrame operators of the load: cleaning, merge, keys, checks."""
