"""Models trained on search behaviour."""
