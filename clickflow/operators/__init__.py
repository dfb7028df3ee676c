"""DataFrame transformations; each takes and returns a DataFrame and works on batch input."""
