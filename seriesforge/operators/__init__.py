"""DataFrame operators of the refinery, grouped by layer and purpose."""
