"""DataFrame -> DataFrame operators of the post pipeline."""
