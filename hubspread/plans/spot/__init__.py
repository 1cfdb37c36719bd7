"""Day-ahead and real-time prices of hubs and price curves."""
