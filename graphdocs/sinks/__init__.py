"""Output sinks: published tables, the document store, bulk files and dumps."""
