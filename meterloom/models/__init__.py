"""Machine learning models: load forecasting, load shape clustering and fault cause classification."""
