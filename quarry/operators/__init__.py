"""DataFrame -> DataFrame operators for text, citation edges and access logs."""
