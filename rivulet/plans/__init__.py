"""Named jobs: each reads the landed tables and returns its result DataFrame."""
