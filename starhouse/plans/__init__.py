"""DataFrame plans that derive the sales star schema (dimensions, calendar and facts) from raw inputs without storing it."""
