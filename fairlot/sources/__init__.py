"""Reading and writing: inputs with fixed schemas, CSV folders and versioned tables."""
