"""functions of the starloom warehouse."""
