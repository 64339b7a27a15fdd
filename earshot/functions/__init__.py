"""Column expressions. ``valence`` and ``mentions`` are Arrow functions; all others are built-in expressions."""
