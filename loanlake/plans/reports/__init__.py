"""Report tables and the jobs that publish them."""
