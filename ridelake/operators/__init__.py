"""Reusable DataFrame operators shared by the models, analyses and checks."""
