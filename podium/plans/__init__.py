"""The warehouse models and the jobs built on them."""
