"""DataFrame-to-DataFrame operators on daily series."""
