"""The dimensional model: night and listing entities, and the star schema built from them."""
