"""Table loading, raw text parsing and writing, and persisted stores."""
