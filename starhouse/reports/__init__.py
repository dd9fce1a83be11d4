"""Sales analysis by order, customer, product, supplier, geography and period."""
