"""A star-schema warehouse for short-term rental listings and their nightly calendars, built with Spark."""

__version__ = "0.1.0"
