"""Operators that turn a document corpus into training data: selection, de-duplication, mixing, packing and output."""
