"""Column functions: floored elapsed days and key-derived stand-in scores."""
