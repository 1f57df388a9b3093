"""Job plans: the loader's stages composed over the stored tables."""
