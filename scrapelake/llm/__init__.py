"""Preparing training text for language models: filters, de-duplication, scoring, mixing and token output.

Operators take and return DataFrames.  Where an operator adds a column whose
name the input already has, the new column replaces the old one.
"""
