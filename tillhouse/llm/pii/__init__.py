"""PII detection with gradient-boosted trees over candidate spans. Executors run only built-in functions."""
