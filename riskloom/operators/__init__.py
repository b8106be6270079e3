"""DataFrame-to-DataFrame operators of the complaint pipeline."""
