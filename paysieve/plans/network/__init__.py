"""Graph analytics on the network of successful payments between users."""
