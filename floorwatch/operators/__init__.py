"""DataFrame -> DataFrame operators of the floor analytics."""
