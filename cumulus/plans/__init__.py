"""Transformations (DataFrame in, DataFrame out) and the stored loads built on them."""
