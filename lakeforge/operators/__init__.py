"""DataFrame operators: de-duplication, star schema, type-2 history, documents, analytics."""
