"""Graph completion models: type, link and property prediction, and entity embeddings."""
