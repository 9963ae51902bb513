"""Analytics reports implemented as pure DataFrame transformations."""
