"""Models trained on the sales history: backorder risk, demand, customer segments and recommendations."""
