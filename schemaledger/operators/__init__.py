"""DataFrame transformations for change capture, script reconstruction and poll state tracking."""
