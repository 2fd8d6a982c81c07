"""The nine loan study reports and the job that writes them."""
