"""The planning reports, assembled from the operators."""
