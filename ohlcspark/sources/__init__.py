"""Readers, validators and writers for the raw market tables."""
