"""plans of the starloom warehouse."""
