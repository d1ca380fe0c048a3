"""Distributed transformations of tiles, polygons and time series."""
