"""Triple sources: tables, endpoints, saved responses, dumps and mapped tables."""
