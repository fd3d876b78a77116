"""Time series models of discounts across shops and games."""
