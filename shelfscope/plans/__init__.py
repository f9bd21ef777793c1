"""Reports built from clean sales and margin tables, and the jobs that run them."""
