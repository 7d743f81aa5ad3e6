"""Readers for the landed exports, each with a declared schema."""
