"""Models trained on warehouse data: segments, repeat purchases, demand, offers and categories."""
