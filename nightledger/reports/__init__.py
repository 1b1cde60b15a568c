"""Analyses of revenue, occupancy and prices."""
