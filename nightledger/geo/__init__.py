"""Geospatial analysis of listings: boundaries, competitors, hotspots and heat-map cells."""
