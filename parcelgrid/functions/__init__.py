"""Column expressions for land-class labels and ring geometry."""
