"""operators of the starloom warehouse."""
