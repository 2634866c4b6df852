"""streaming of the starloom warehouse."""
