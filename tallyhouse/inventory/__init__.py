"""Inventory analytics: stock buildup and ageing, vendor delivery performance, and replenishment planning."""
