"""Define privacy policies and apply them to typed records and untyped JSON."""
