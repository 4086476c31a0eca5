"""Column expressions over RDF terms, document keys, text and literals. All run in the JVM."""
