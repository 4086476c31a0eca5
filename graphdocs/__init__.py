"""Build searchable entity documents and type schemas from RDF graphs with PySpark."""

__version__ = "0.1.0"
