"""sources of the starloom warehouse."""
