"""Lightweight, reproducible models for stores, products and loyalty cards."""
