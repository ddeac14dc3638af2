"""DataFrame-to-DataFrame operators of the weekly sales library."""
