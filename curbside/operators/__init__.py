"""DataFrame -> DataFrame transformations; each works on batch and streaming input
unless its docstring says otherwise."""
