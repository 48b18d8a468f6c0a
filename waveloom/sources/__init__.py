"""Readers for fixed-width archives, Stata files and a study's stored tables."""
