"""Reusable DataFrame operators shared by the analyses."""
