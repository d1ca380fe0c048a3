"""Output storage: checkpoints, atomically committed tables, tile catalogs and image files."""
