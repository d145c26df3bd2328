"""DataFrame transformations. `trips` always means cleaned trips; `records` may still be invalid."""
