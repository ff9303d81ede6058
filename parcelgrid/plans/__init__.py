"""End-to-end jobs that write shards, rasters, mosaics and tile sets."""
