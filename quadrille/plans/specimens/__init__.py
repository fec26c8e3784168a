"""Projection, clustering and mixture classification of mushroom specimens."""
