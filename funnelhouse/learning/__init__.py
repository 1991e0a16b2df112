"""Models trained on historical deals: win probability, deal amount and product recommendations."""
