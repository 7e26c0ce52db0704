"""Reading and writing topics and keyed tables."""
