"""Joins and business definitions shared by feeds, audits and reports."""
