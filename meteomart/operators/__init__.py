"""DataFrame operators the loads are composed of."""
