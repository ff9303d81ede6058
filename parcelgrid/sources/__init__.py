"""Readers and writers for layers, shards, rasters and tiles."""
