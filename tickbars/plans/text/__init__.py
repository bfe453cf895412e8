"""Word counts over collections of text."""
