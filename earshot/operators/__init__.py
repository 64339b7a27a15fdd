"""DataFrame transformations. Word lists and thresholds are passed as arguments; no storage paths are defined here."""
