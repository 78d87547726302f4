"""Price models on MLlib: metrics, robust and least-squares fits, model selection."""
