"""Statistical models of devices and machines."""
