"""Distributed operators over transaction tables."""
