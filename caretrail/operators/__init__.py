"""DataFrame -> DataFrame operators for hospital-stay data."""
