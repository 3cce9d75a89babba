"""DataFrame-to-DataFrame operators; each module covers one area of the engine."""
