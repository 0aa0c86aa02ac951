"""DataFrame transformations that turn raw documents and overlapping loads into clean tables."""
