"""DataFrame → DataFrame transforms, one module per business area."""
