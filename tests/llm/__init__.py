"""Tests for the LLM text preprocessing operators. All text, including insults and PII, is synthetic."""
