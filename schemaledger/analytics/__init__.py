"""Reports and models over the fleet's change history, catalogs and polls."""
