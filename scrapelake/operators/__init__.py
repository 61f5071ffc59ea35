"""DataFrame -> DataFrame operators over samples, messages and server answers."""
