"""Procurement analytics: purchase prices, cheaper sources, spend concentration and vendor grouping."""
