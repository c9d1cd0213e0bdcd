"""Detect credentials in text using fixed rules and grammars inferred from examples."""
