"""DataFrame transformations. All are lazy unless their docstring says otherwise."""
