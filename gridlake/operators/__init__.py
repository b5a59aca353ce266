"""Domain-independent DataFrame operators that Spark does not provide, composed from its built-ins."""
