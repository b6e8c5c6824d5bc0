"""Warehouse models: current state, staging and the standings mart."""
