"""Customer profiles, loyalty metrics and identity resolution."""
