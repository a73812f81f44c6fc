"""DataFrame -> DataFrame transforms. None of them triggers an action."""
