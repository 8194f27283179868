"""DataFrame operators: reports, privacy transforms, similarity search and Bloom filters."""
