"""Readers for the transaction tables and the topic."""
