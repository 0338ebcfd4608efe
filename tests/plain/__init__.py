"""Unoptimized, row-by-row Python reference implementations used to verify the Spark jobs."""
