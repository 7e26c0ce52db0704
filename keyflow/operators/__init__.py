"""DataFrame operators over topic messages and keyed tables."""
