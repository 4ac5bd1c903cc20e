"""DataFrame-to-DataFrame operators of the historian."""
