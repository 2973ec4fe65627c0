"""Merchandising and marketing reports built on the modelled tables."""
