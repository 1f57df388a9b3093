"""DataFrame -> DataFrame operators of the loader and its reports."""
