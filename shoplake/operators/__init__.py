"""Domain-agnostic DataFrame transformations.

Each returns exact results and keeps tasks balanced under heavy key skew.
"""
